from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.frames import work_tables
from ledgerlake.llm.linkage import BlockSize, find_spanning_edges
from ledgerlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ledgerlake.llm.sketches import (
    ShingleSketcher,
    estimated_similarity,
    sketch_distances,
)
from tests.llm.corpora import (
    make_documents,
    generate_words,
    preserves_clashing_columns,
    with_clashing_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_near_duplicates(texts, percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = find_connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingle_sets
    )


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def test_odd_sketches_estimate_high_jaccard_similarity_accurately():
    sketcher = ShingleSketcher()
    rng = random.Random(0)
    errors = []
    for seed in range(200):
        words = generate_words(300, seed)
        pair = " ".join(words), " ".join(apply_random_edits(words, 1 + seed % 6, rng))
        left, right = map(shingles, pair)
        _, _, bands, sketches = sketcher.sketch([text.encode() for text in pair])
        errors.append(
            estimated_similarity(sketch_distances(sketches))[0, 1]
            - len(left & right) / len(left | right)
        )
        assert sketcher.may_be_near(sketches).all() and (bands[0] == bands[1]).any()
    assert abs(np.mean(errors)) < 0.005 and np.std(errors) < 0.025
    unrelated = sketcher.sketch(
        [" ".join(generate_words(300, seed)).encode() for seed in range(50)]
    )[3]
    assert np.array_equal(sketcher.may_be_near(unrelated), np.eye(50, dtype=bool))


def test_similarity_threshold_is_exact_at_boundary():
    words = [f"w{i}" for i in range(24)]
    texts = [" ".join(words[:count]).encode() for count in (24, 21, 20)]
    assert ShingleSketcher(0.85).are_near(texts)[0].tolist() == [True, True, False]


def test_large_group_yields_exact_components_with_bounded_block_size(spark):
    rng = random.Random(0)
    points = [rng.randrange(3) for _ in range(300)] + [
        rng.randrange(250) for _ in range(60)
    ]
    rows = [(1, node, bytes([point])) for node, point in enumerate(points)]

    def compute_adjacency(payloads):
        assert len(payloads) < 100
        values = np.frombuffer(b"".join(payloads), np.uint8).astype(int)
        return np.abs(values[:, None] - values) <= 3

    with work_tables(spark) as store:
        members = spark.createDataFrame(rows, "group long, node long, payload binary")
        edges = find_spanning_edges(
            members, compute_adjacency, BlockSize(rows=20), store
        ).collect()
    nodes = range(len(points))
    all_edges = [
        (src, dst)
        for src, dst in combinations(nodes, 2)
        if abs(points[src] - points[dst]) <= 3
    ]
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, all_edges
    )
    assert len(edges) < 2 * len(points)


def test_matches_brute_force_on_dense_clusters_chains_and_edge_cases(spark):
    rng = random.Random(1)
    base = generate_words(120, seed=1)
    cluster = [
        apply_random_edits(base, rng.choice([0, 1, 1, 2, 3]), rng) for _ in range(90)
    ]
    chain = [generate_words(150, seed=2)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    long_doc = generate_words(60_000, seed=3)
    long_docs = [
        long_doc,
        apply_random_edits(long_doc, 50, rng),
        long_doc[:40_000] + generate_words(20_000, seed=4),
    ]
    texts = [
        *map(" ".join, cluster + chain + long_docs),
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "É b",
        "é b",
        "a b c",
    ]
    rng.shuffle(texts)

    groups = near_duplicate_groups(
        make_documents(spark, texts), ShingleSketcher(0.85), BlockSize(rows=16)
    )
    assert sorted(map(tuple, groups.collect())) == brute_force_near_duplicates(
        dict(enumerate(texts)), percent=85
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text, other_text = (" ".join(generate_words(80, seed)) for seed in (1, 2))
    texts = [text + " more", text, text, other_text, other_text, text, None, None]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_documents(spark, texts, [5, 3, 3, 8, 9, None, 1, 2]))
    ).collect()
    assert sorted((str(row.doc_id), row.text) for row in deduplicated) == [
        ("1", None),
        ("2", None),
        ("3", text),
        ("8", other_text),
        ("None", text),
    ]
    assert preserves_clashing_columns(deduplicated)


def test_empty_table_and_invalid_threshold(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        ShingleSketcher(threshold=0.3)


def test_query_matches_brute_force(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    groups = sorted(
        map(tuple, queries.near_duplicate_groups(spark, sample_dir).collect())
    )
    assert groups == brute_force_near_duplicates(texts, percent=85) and not all(
        is_canonical for *_, is_canonical in groups
    )
