"""Exact top-k inner-product search over a pivot-distance index (after Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Sorted by this key, a pivot's vectors form
annuli, which are stored in cells of bounded size, so a skewed pivot or a large group of duplicate vectors is spread
over many tasks. A query first searches its home cell, where it would itself be indexed. By the triangle inequality,
the k-th score found there bounds the distances from each pivot at which a vector can score as well, and only the cells
in that range are probed next. Within a cell, the search expands annulus by annulus from the query's own distance and
stops at the same bound, which tightens as better matches are found.

Ties are broken by the smaller id, so only the first few of a group of duplicate vectors can appear in any top k. The
rest stay in the index but are never scored, so query cost does not grow with the number of duplicates.

The choice of pivots affects only performance. If the vectors have no structure to prune by, this is a blocked scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ledgerlake.llm.frames import uniform
from ledgerlake.toolkit.joins import broadcast_if_small, skew_safe_join
from ledgerlake.toolkit.scratch import truncate_lineage

_ANNULUS_ROWS = 256
_ROWS_PER_BATCH = 256
_LLOYD_STEPS = 8

# Relative tolerance used to widen the bounds, far larger than any floating-point rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-distance index. `rows` has the columns vec_id, vector, pivot, distance and cell.

    `cells` holds each cell's nearest and farthest distance, its first_id and, if all its vectors are identical, their
    hash in `pile`.
    """

    pivots: np.ndarray
    longest: np.ndarray
    rows: DataFrame
    cells: DataFrame


def build_index(
    vectors: DataFrame,
    max_pivots: int = 1024,
    sample_rows: int = 20_000,
    cell_rows: int = 8192,
) -> PivotIndex:
    """Index `vectors` (vec_id, embedding), using the k-means centroids of at most `sample_rows` rows as pivots.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded,
    and duplicate rows count as separate candidates. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_rows, dim = valid_vectors.agg(
        count("*"), coalesce(F.max(size("vector")), lit(0))
    ).first()
    sample_key = uniform("vec_id")
    sample = (
        valid_vectors.where(sample_key < 1.1 * sample_rows / max(num_rows, 1))
        .orderBy(sample_key)
        .limit(sample_rows)
        .toArrow()
    )
    pivots = _fit_centroids(
        _to_matrix(sample["vector"], dim, float),
        min(max_pivots, math.isqrt(num_rows) // 2),
    )

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            points = _to_matrix(batch["vector"], dim, float)
            pivot_ids = _nearest_pivots(points, pivots)
            new_columns = [
                pivot_ids.astype(np.int32),
                _norms(points - pivots[pivot_ids]),
                _norms(points),
            ]
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                [*batch.column_names, "pivot", "distance", "norm"],
            )

    sort_keys = ("pivot", "distance", "vec_id")
    rows = truncate_lineage(
        valid_vectors.mapInArrow(
            assign_pivots,
            f"{valid_vectors.schema.toNullable().toDDL()}, pivot int, distance double, norm double",
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(
            "cell", call_function("div", monotonically_increasing_id(), lit(cell_rows))
        )
    )
    cells = truncate_lineage(_cell_stats(rows))
    max_norms = np.full(len(pivots), np.nan)
    for pivot_id, norm in cells.groupBy("pivot").max("norm").collect():
        max_norms[pivot_id] = norm
    return PivotIndex(pivots, max_norms, rows.drop("norm"), cells.drop("norm"))


def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_rows: int = 2048,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the k highest inner products of each query (vec_id, embedding).

    Ties are broken by the smaller vec_id, and a query gets fewer than k rows only if there are fewer candidates. Scores
    are exact longs if both sides are integral, otherwise doubles. Invalid queries are dropped as in `build_index`, and
    queries that share an id are deduplicated to the vector that sorts first. Each task searches one cell for about
    `block_rows` queries.
    """
    unique_queries = truncate_lineage(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector"))
        .toDF("query_id", "vector")
    )
    score_type = (
        "long"
        if _is_integral(unique_queries, "vector") and _is_integral(index.rows, "vector")
        else "double"
    )
    cells = broadcast_if_small(truncate_lineage(_prune_cells(index.cells, k)))

    def search_and_rank(probes: DataFrame) -> DataFrame:
        matches = _search_cells(index, probes, k, exclude_self, block_rows, score_type)
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )

    unbounded = lit(-math.inf)
    home_candidates = skew_safe_join(
        _route_queries(
            unique_queries.withColumn("floor", unbounded), index, nearest_only=True
        ),
        cells,
        ["pivot"],
    )
    gap = greatest(col("nearest") - col("distance"), col("distance") - col("farthest"))
    closest_cell = F.min(
        struct(gap, xxhash64("query_id", "cell"), "pivot", "cell")
    ).alias("home")
    home_cells = (
        home_candidates.groupBy("query_id")
        .agg(closest_cell)
        .select("query_id", "home.pivot", "home.cell")
    )
    initial_matches = search_and_rank(
        unique_queries.join(home_cells, "query_id").withColumn("floor", unbounded)
    )

    thresholds = initial_matches.where(col("rank") == k).select("query_id", "score")
    bounded_queries = truncate_lineage(
        unique_queries.join(thresholds, "query_id", "left").withColumn(
            "floor", coalesce("score", unbounded)
        )
    )
    in_range = (col("farthest") >= col("low")) & (col("nearest") <= col("high"))
    return search_and_rank(
        skew_safe_join(
            _route_queries(bounded_queries, index, nearest_only=False), cells, ["pivot"]
        ).where(in_range)
    )


def _cell_stats(rows: DataFrame) -> DataFrame:
    all_equal = (F.min("distance") == F.max("distance")) & (
        F.min("hash") == F.max("hash")
    )
    return (
        rows.withColumn("hash", xxhash64("vector"))
        .groupBy("pivot", "cell")
        .agg(
            F.min("distance").alias("nearest"),
            F.max("distance").alias("farthest"),
            F.max("norm").alias("norm"),
            F.min("vec_id").alias("first_id"),
            when(all_equal, F.min("hash")).alias("pile"),
        )
    )


def _prune_cells(cells: DataFrame, k: int) -> DataFrame:
    """Drop redundant cells of duplicates. Only a vector's first k + 1 ids can rank, allowing for one self-match."""
    rank = dense_rank().over(
        Window.partitionBy("pivot", "nearest", "pile").orderBy("first_id")
    )
    top_duplicate_cells = (
        cells.where(col("pile").isNotNull())
        .withColumn("depth", rank)
        .where(col("depth") <= k + 1)
    )
    return (
        cells.where(col("pile").isNull())
        .unionByName(top_duplicate_cells.drop("depth"))
        .drop("first_id", "pile")
    )


def _candidate_rows(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the first k + 1 ids in each run of duplicate vectors. Rows must be sorted by distance and id."""
    is_new_vector, is_new_id = np.ones((2, len(ids)), bool)
    is_new_vector[1:] = (vectors[1:] != vectors[:-1]).any(axis=1) | (ids[1:] < ids[:-1])
    is_new_id[1:] = ids[1:] != ids[:-1]
    id_ranks = np.cumsum(is_new_id)
    return id_ranks - np.maximum.accumulate(np.where(is_new_vector, id_ranks, 0)) <= k


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType.elementType, IntegralType)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector_type = (
        "array<long>" if _is_integral(vectors, "embedding") else "array<double>"
    )
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & is_finite(col("embedding"))
    )
    return valid_vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(vector_type).alias("vector")
    )


def _route_queries(
    queries: DataFrame, index: PivotIndex, nearest_only: bool
) -> DataFrame:
    """Return one row per query and pivot to probe, with their distance and the distance range (low, high) to search."""
    pivots, max_norms = index.pivots, index.longest
    nonempty_ids = np.flatnonzero(~np.isnan(max_norms))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            points = _to_matrix(batch["vector"], pivots.shape[1], float)
            thresholds = batch["floor"].to_numpy()
            nearest_ids = (
                nonempty_ids[_nearest_pivots(points, pivots[nonempty_ids])]
                if len(nonempty_ids)
                else None
            )
            for pivot_id in nonempty_ids:
                search_range = _DistanceBounds(
                    points, pivots[pivot_id], max_norms[pivot_id]
                )
                low, high = search_range.bounds(thresholds)
                routed = np.flatnonzero(
                    nearest_ids == pivot_id if nearest_only else low <= high
                )
                new_columns = [
                    np.full(len(routed), pivot_id, np.int32),
                    search_range.distance[routed],
                    low[routed],
                    high[routed],
                ]
                names = [*batch.column_names, "pivot", "distance", "low", "high"]
                yield pa.record_batch(
                    [*batch.take(routed).columns, *new_columns], names
                )

    queries = queries.select("query_id", "vector", "floor")
    schema = f"{queries.schema.toNullable().toDDL()}, pivot int, distance double, low double, high double"
    return queries.mapInArrow(route, schema)


def _search_cells(
    index: PivotIndex,
    probes: DataFrame,
    k: int,
    exclude_self: bool,
    block_rows: int,
    score_type: str,
) -> DataFrame:
    """Return the top k matches per query in each probed cell. A cell is replicated once per block of its queries."""
    pivots = index.pivots
    cell_keys = ["pivot", "cell"]
    dtype = np.int64 if score_type == "long" else np.float64
    block_counts = probes.groupBy(cell_keys).agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    block_counts = broadcast_if_small(truncate_lineage(block_counts))
    query_block = pmod(xxhash64("query_id"), "blocks")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    salted_queries = skew_safe_join(probes, block_counts, cell_keys).select(
        *cell_keys, query_block, "query_id", "vector", "floor"
    )
    salted_queries = salted_queries.toDF(
        *cell_keys, "block", "query_id", "vector", "floor"
    )
    replicated_rows = skew_safe_join(index.rows, block_counts, cell_keys).select(
        *cell_keys, explode(all_blocks), "vec_id", "vector", "distance"
    )
    replicated_rows = replicated_rows.toDF(
        *cell_keys, "block", "vec_id", "vector", "distance"
    )

    def search_block(
        key: tuple[pa.Scalar, ...], queries: pa.Table, rows: pa.Table
    ) -> pa.Table:
        sorted_rows = rows.sort_by([("distance", "ascending"), ("vec_id", "ascending")])
        return _search_cell(
            queries, sorted_rows, pivots[key[0].as_py()], k, exclude_self, dtype
        )

    cogrouped = salted_queries.groupBy(*cell_keys, "block").cogroup(
        replicated_rows.groupBy(*cell_keys, "block")
    )
    return cogrouped.applyInArrow(
        search_block, f"query_id long, vec_id long, score {score_type}"
    )


class _DistanceBounds:
    """Per-query bounds on the pivot distance at which a vector with norm up to `max_norm` can reach a given score."""

    def __init__(self, queries: np.ndarray, pivot: np.ndarray, max_norm: float) -> None:
        self.distance = _norms(queries - pivot)
        self._norm = _norms(queries)
        self._at_pivot = queries @ pivot
        self._longest = max_norm
        self._slack = _TOLERANCE * (self._norm + max_norm + np.linalg.norm(pivot))

    def bounds(self, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper distance bounds. The lower exceeds the upper if the range is empty.

        Reaching `threshold` requires |q - x|^2 <= |q|^2 + max_norm^2 - 2 * threshold, and the pivot distances of x and
        q differ by at most |q - x|. It also requires dot(q, p) + |q| |x - p| >= threshold.
        """
        squared_radius = (
            self._norm**2 + self._longest**2 - 2 * thresholds + self._slack**2
        )
        radius = np.where(
            squared_radius >= 0, np.sqrt(np.abs(squared_radius)) + self._slack, -np.inf
        )
        min_distance = np.divide(
            thresholds - self._at_pivot,
            self._norm,
            out=np.zeros(len(thresholds)),
            where=self._norm > 0,
        )
        return (
            np.maximum(self.distance - radius, min_distance - self._slack),
            self.distance + radius,
        )


def _search_cell(
    queries: pa.Table,
    rows: pa.Table,
    pivot: np.ndarray,
    k: int,
    exclude_self: bool,
    dtype: type,
) -> pa.Table:
    query_vectors = _to_matrix(queries["vector"], len(pivot), dtype)
    cell_vectors = _to_matrix(rows["vector"], len(pivot), dtype)
    query_ids = queries["query_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    distances = rows["distance"].to_numpy()
    is_candidate = _candidate_rows(cell_vectors, ids, k)
    cell_vectors = cell_vectors[is_candidate]
    ids = ids[is_candidate]
    distances = distances[is_candidate]
    search_range = _DistanceBounds(
        query_vectors.astype(float),
        pivot,
        _norms(cell_vectors.astype(float)).max(initial=0),
    )
    thresholds = queries["floor"].to_numpy().copy()
    starts = range(0, len(ids), _ANNULUS_ROWS)
    query_starts = (
        np.searchsorted(distances, search_range.distance)
        // _ANNULUS_ROWS
        * _ANNULUS_ROWS
    )
    outward = [(start, query_starts <= start) for start in starts]
    inward = [(start, query_starts > start) for start in reversed(starts)]

    top_matches = np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0, dtype)
    for start, query_mask in outward + inward:
        annulus, (low, high) = slice(start, start + _ANNULUS_ROWS), search_range.bounds(
            thresholds
        )
        active = np.flatnonzero(
            query_mask & (low <= distances[annulus][-1]) & (high >= distances[start])
        )
        if len(active):
            scores = _inner_products(query_vectors[active], cell_vectors[annulus])
            is_match = (
                scores >= thresholds[active, None] - _TOLERANCE * np.abs(scores).max()
            )
            if exclude_self:
                is_match &= query_ids[active, None] != ids[annulus]
            query_indices, match_indices = np.nonzero(is_match)
            merged = map(
                np.concatenate,
                zip(
                    top_matches,
                    (
                        active[query_indices],
                        ids[annulus][match_indices],
                        scores[is_match],
                    ),
                ),
            )
            top_matches = _keep_top_k(*merged, k, thresholds)
    return pa.table(
        {
            "query_id": query_ids[top_matches[0]],
            "vec_id": top_matches[1],
            "score": top_matches[2],
        }
    )


def _keep_top_k(
    query_indices: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top k matches per query, tightening `thresholds` in place to the k-th score where there is one."""
    order = np.lexsort((ids, -scores, query_indices))
    ranks = np.arange(len(order)) - np.searchsorted(
        query_indices[order], query_indices[order]
    )
    kth_indices = order[ranks == k - 1]
    top_indices = order[ranks < k]
    np.maximum.at(thresholds, query_indices[kth_indices], scores[kth_indices])
    return query_indices[top_indices], ids[top_indices], scores[top_indices]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use the much faster floating-point path whenever it is exact."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if _norms(left_float).max() * _norms(right_float).max() < 2**52:
        return (left_float @ right_float.T).astype(left.dtype)
    return left @ right.T


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type
) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to the index dimension `dim`."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _norms(points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", points, points))


def _nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin(_norms(pivots) ** 2 - 2 * points @ pivots.T, axis=1)


def _fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit at least one centroid with Lloyd's algorithm, initialised from the first rows of the sample."""
    centroids = (
        np.unique(sample[: max(num_centroids, 1)], axis=0)
        if sample.size
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_pivots(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
