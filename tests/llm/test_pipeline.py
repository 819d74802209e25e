from __future__ import annotations

import corpus_pipeline
from ledgerlake.toolkit.scratch import truncate_lineage
from tests.llm.corpora import (
    make_documents,
    generate_words,
    preserves_clashing_columns,
    with_clashing_columns,
)


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, sample_dir):
    clean_texts = [" ".join(generate_words(100, seed)) for seed in range(30)]
    benchmark_text = spark.read.parquet(f"{sample_dir}/benchmark.parquet").first().text
    email = "made.up@example.com"
    dirty_texts = {
        30: None,
        31: "12345 !!",
        32: clean_texts[0] + " again",
        33: " ".join([*generate_words(200, seed=33), benchmark_text]),
        34: " ".join([*generate_words(100, seed=34), email]),
    }
    texts = [*clean_texts, *dirty_texts.values(), clean_texts[1]]
    columns = {"lang": [None] + ["xx"] * 35, "source": ["a", "b", None] * 12}
    docs = make_documents(spark, texts, [*range(35), 1], **columns).selectExpr(
        "*", "CAST(NULL AS long) AS n_chars"
    )
    docs = with_clashing_columns(docs)
    rows_by_stage = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = truncate_lineage(stage(spark, docs, sample_dir))
        rows_by_stage[name] = sorted(docs.collect(), key=lambda row: row.doc_id)
        assert preserves_clashing_columns(rows_by_stage[name]) and (
            name == "mixing" or docs.dtypes == input_dtypes
        )

    ids = {name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()}
    assert ids["language_id"] == [0, 1, *range(1, 30), 32, 33, 34]
    assert ids["near_duplicates"] == [*range(30), 33, 34]
    assert ids["decontamination"] == ids["personal_data"] == [*range(30), 34]
    *unchanged, pseudonymized = (row.text for row in rows_by_stage["personal_data"])
    assert (
        unchanged == clean_texts and "@" in pseudonymized and email not in pseudonymized
    )
    assert set(ids["mixing"]) < set(ids["personal_data"]) and len(ids["mixing"]) > len(
        set(ids["mixing"])
    )


def test_empty_corpus_produces_empty_mixture(spark, sample_dir, tmp_path):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{sample_dir}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    mixture = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert mixture.count() == 0
    assert mixture.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy_no",
        "shuffle_key",
    ]
