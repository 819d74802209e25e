from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql.functions import col

from ledgerlake.llm import queries
from ledgerlake.llm.mixing import resample_documents, poisson_quantile, repetition_rates
from tests.llm.corpora import (
    make_documents,
    preserves_clashing_columns,
    uses_python_udf,
    with_clashing_columns,
)


def test_poisson_quantile_inverts_cdf(spark):
    def compute_quantile(probability, mean):
        pmf = (
            (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
            if mean
            else [1]
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = [
        (p, mean)
        for p in (1e-9, 0.2, 0.5, 0.93, 1 - 1e-7)
        for mean in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    result_df = spark.createDataFrame(cases, "p double, mean double").select(
        poisson_quantile(col("p"), col("mean"))
    )
    assert [row[0] for row in result_df.collect()] == [
        compute_quantile(*case) for case in cases
    ]


def test_mixture_matches_weights_and_shuffle_is_independent_of_partitioning(spark):
    sources = ["big"] * 6000 + ["small"] * 500 + [None] * 500 + ["unlisted"] * 100
    docs = make_documents(
        spark,
        ["four" if source == "big" else "ab" for source in sources],
        source=sources,
    )
    rates = repetition_rates(
        docs, {"big": 2, "small": 1, None: 1, "absent": 5}, epochs=2
    )
    rows = resample_documents(docs, rates).collect()

    chars_by_source = Counter()
    for row in rows:
        chars_by_source[row.source] += len(row.text)
    assert chars_by_source == pytest.approx(
        {"big": 26_200, "small": 13_100, None: 13_100}, rel=0.05
    )
    assert len({(row.doc_id, row.copy_no) for row in rows}) == len(rows)
    assert sum(a.doc_id < b.doc_id for a, b in pairwise(rows)) == pytest.approx(
        len(rows) / 2, rel=0.05
    )
    assert sorted(
        map(str, resample_documents(docs.repartition(3), rates).collect())
    ) == sorted(map(str, rows))
    assert resample_documents(docs, rates, seed=1).count() != len(rows)


def test_temperature_flattens_source_distribution(spark):
    docs = make_documents(
        spark, ["x" * 900, "x" * 100, "", None], source=["a", "b", "empty", "empty"]
    )
    rates = {
        row.source: (row.target_share, row.rate)
        for row in repetition_rates(docs).collect()
    }
    assert rates == {
        "a": pytest.approx((0.75, 750 / 900)),
        "b": pytest.approx((0.25, 2.5)),
        "empty": (0, 0),
    }
    with pytest.raises(ValueError):
        repetition_rates(docs, {"a": -1})


def test_handles_edge_case_rows(spark):
    texts = [None, "", "same", "same", "long " * 100_000]
    docs = with_clashing_columns(
        make_documents(
            spark, texts, [None, 1, 2, 2, 3], source=[None] * 5, copy_no=["x"] * 5
        )
    )
    rows = resample_documents(docs, repetition_rates(docs, epochs=12)).collect()
    copies = Counter(row.doc_id for row in rows)
    assert set(copies) == {None, 1, 2, 3} and copies[2] == 2 * max(
        row.copy_no for row in rows if row.doc_id == 2
    )
    assert preserves_clashing_columns(rows)
    assert (
        resample_documents(docs.limit(0), repetition_rates(docs.limit(0))).count() == 0
    )


def test_query_preserves_corpus_size_without_python_udfs(spark, larger_dir):
    mixture = queries.source_mixture(spark, larger_dir)
    assert not uses_python_udf(mixture)
    assert mixture.count() == pytest.approx(
        spark.read.parquet(f"{larger_dir}/documents.parquet").count(), rel=0.15
    )
