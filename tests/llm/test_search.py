from __future__ import annotations

import numpy as np
import pytest

from ledgerlake.llm import queries, search
from tests.llm.corpora import run_reference_sql, with_clashing_columns


def make_vectors(spark, rows, element_type="long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_knn(rows, query_ids, k):
    expected = []
    for query_id, query in (row for row in rows if row[0] in query_ids):
        candidates = [row for row in rows if row[0] != query_id]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(expected)


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(0, 300, (6, 5))
    return np.rint(
        centroids[rng.integers(6, size=count)] + rng.normal(0, 12, (count, 5))
    ).astype(int)


def test_matches_brute_force_with_clusters_duplicates_and_small_cells(spark):
    points = generate_clustered_vectors(1800)
    points[::3] = points[0]
    points[7], points[14] = 0, points[1] * 10**6
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors(spark, rows)
    index = search.build_index(vectors_df, max_pivots=3, sample_rows=200, cell_rows=700)
    result_df = search.top_k(
        index, vectors_df.where("vec_id % 7 = 0"), k=4, block_rows=50
    )
    assert index.rows.count() == len(rows)
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        rows, range(0, len(rows), 7), k=4
    )


@pytest.mark.parametrize("cell_rows", [1, 8])
def test_prunes_cells_of_identical_vectors_even_with_duplicate_ids(spark, cell_rows):
    rows = [(vec_id, [9, 9]) for vec_id in [0] * 6 + list(range(1, 200))] + [
        (200, [9, 8]),
        (201, [1, 30]),
    ]
    vectors_df = make_vectors(spark, rows)
    index = search.build_index(vectors_df, max_pivots=1, cell_rows=cell_rows)
    result_df = search.top_k(index, vectors_df.where("vec_id IN (0, 2, 150, 200)"), k=3)
    assert index.rows.count() == len(rows)
    assert search._prune_cells(index.cells, k=3).count() < index.cells.count() / 3
    assert sorted(map(tuple, result_df.collect())) == sorted(
        set(brute_force_knn(rows, {0, 2, 150, 200}, k=3))
    )


def test_distance_bounds_keep_all_matches_and_prune_distant_clusters():
    points = generate_clustered_vectors(600).astype(float)
    pivots = search._fit_centroids(points, 12)
    assignments = search._nearest_pivots(points, pivots)
    score_thresholds = np.sort(points @ points.T)[:, -5]
    n_candidates = 0
    for pivot_id, pivot in enumerate(pivots):
        members = points[assignments == pivot_id]
        low, high = search._DistanceBounds(
            points, pivot, np.linalg.norm(members, axis=1).max()
        ).bounds(score_thresholds)
        distances = np.linalg.norm(members - pivot, axis=1)
        in_bounds = (low[:, None] <= distances) & (distances <= high[:, None])
        assert in_bounds[points @ members.T >= score_thresholds[:, None]].all()
        n_candidates += in_bounds.sum()
    assert n_candidates < 0.3 * len(points) ** 2


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (None, [1.0]),
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan")]),
        (4, [float("-inf"), 0.0]),
    ]
    valid_rows = [
        (5, [1.0, 2.0]),
        (6, [3.0]),
        (6, [3.0]),
        (7, []),
        (8, [-1.0, 0.5, 9.0]),
    ]
    vectors_df = with_clashing_columns(
        make_vectors(spark, invalid_rows + valid_rows, "float")
    )
    result_df = search.top_k(search.build_index(vectors_df), vectors_df)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        set(brute_force_knn(valid_rows, {5, 6, 7, 8}, k=10))
    )


@pytest.mark.parametrize("empty", ["index", "queries"])
def test_empty_tables(spark, empty):
    non_empty_df = make_vectors(spark, [(1, [1, 2])])
    empty_df = make_vectors(spark, [])
    vectors_df, queries_df = (
        (empty_df, non_empty_df) if empty == "index" else (non_empty_df, empty_df)
    )
    assert search.top_k(search.build_index(vectors_df), queries_df).count() == 0


def test_query_matches_reference_sql(spark, largest_dir):
    result_df = queries.nearest_embeddings(spark, largest_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, result_df.collect())) == run_reference_sql(
        "nearest_embeddings", largest_dir, ["embeddings"]
    )
