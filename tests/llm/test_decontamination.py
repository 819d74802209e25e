from __future__ import annotations

import math
import random
import re

import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.decontamination import MatchRule, decontaminate, find_contamination
from tests.llm.corpora import (
    make_documents,
    generate_words,
    preserves_clashing_columns,
    run_reference_sql,
    with_clashing_columns,
)

BENCHMARK_ITEM_WORDS = generate_words(20, seed=1)


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, rule):
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        window_size = min(len(item_words), rule.window_words or len(item_words))
        shingle_size = min(window_size, rule.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for window in (
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if item_words
        ):
            for start in range(len(words) - window_size + 1):
                matched_offsets = {
                    offset
                    for offset in offsets
                    for doc_offset in offsets[
                        max(offset - rule.max_shift, 0) : offset + rule.max_shift + 1
                    ]
                    if window[offset : offset + shingle_size]
                    == words[start + doc_offset : start + doc_offset + shingle_size]
                }
                if len(matched_offsets) >= math.ceil(
                    len(offsets) * rule.min_containment - 1e-9
                ):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return len(words), matched_positions, sorted(matched_item_ids)


@pytest.mark.parametrize(
    ("rule", "block_bytes"),
    [
        (MatchRule(), 2_500),
        (
            MatchRule(
                window_words=None, shingle_words=2, min_containment=0.7, max_shift=2
            ),
            10**6,
        ),
    ],
)
def test_matches_brute_force_on_a_tiny_vocabulary(spark, rule, block_bytes):
    rng = random.Random(0)
    vocabulary = ["a", "B", "c7", "É", "é", "dd"]
    items = [
        " ".join(rng.choices(vocabulary, k=length))
        for length in (0, 2, 4, 12, 13, 14, 30)
    ]
    texts = []
    for _ in range(40):
        injected_words = rng.choice(items).split()[rng.randint(0, 2) :]
        injected_words.insert(rng.randint(0, 40), "extra")
        texts.append(
            ", ".join(
                [*rng.choices(vocabulary, k=rng.choice([0, 3, 505])), *injected_words]
            )
        )

    for row in find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), rule, block_bytes
    ).collect():
        n_words, matched_positions, item_ids = brute_force_contamination(
            texts[row.doc_id], items, rule
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(matched_positions),
            item_ids,
        )
        assert {
            position for start, end in row.passages for position in range(start, end)
        } == matched_positions


def test_edge_case_rows_and_contamination_threshold(spark):
    passage = " ".join(BENCHMARK_ITEM_WORDS[:13])
    at_threshold, below_threshold = (
        " ".join([passage, *["filler"] * count]) for count in (247, 248)
    )
    very_long = "filler " * 200_000 + passage
    texts = [
        None,
        "",
        "?!",
        " ".join(BENCHMARK_ITEM_WORDS[:12]),
        at_threshold,
        below_threshold,
        very_long,
        passage,
        passage,
        passage,
        "clean",
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 7, 7, None, None])
    )
    benchmark_df = with_clashing_columns(
        make_benchmark(
            spark, [" ".join(BENCHMARK_ITEM_WORDS)] * 3 + [None, ""], [9, 9, None, 1, 2]
        )
    )

    actual = (
        find_contamination(docs_df, benchmark_df)
        .select("doc_id", "n_hit", "item_ids", "contaminated")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == sorted(
        [(doc_id, 0, [], False) for doc_id in (0, 1, 2, 3, None)]
        + [(doc_id, 13, [9], doc_id not in (5, 6)) for doc_id in (4, 5, 6, 7, None)],
        key=str,
    )
    clean_rows = decontaminate(docs_df, benchmark_df).collect()
    assert [row.text for row in clean_rows] == [
        text for text in texts if text not in (passage, at_threshold)
    ]
    assert preserves_clashing_columns(clean_rows)


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, ["one item"])
        ).count()
        == 0
    )
    (row,) = find_contamination(
        make_documents(spark, ["two words"]), make_benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_query_matches_reference_sql(spark, sample_dir):
    rows = sorted(
        map(tuple, queries.benchmark_contamination(spark, sample_dir).collect())
    )
    assert rows == run_reference_sql(
        "benchmark_contamination", sample_dir, ["documents", "benchmark"]
    )
    assert any(row[-1] for row in rows)
