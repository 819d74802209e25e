"""Predefined corpus queries over a directory containing the documents, labels, benchmark and embeddings tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    floor,
    sha2,
    size,
    sort_array,
    transform,
)

from ledgerlake.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    pii,
    quality,
    search,
    toxicity,
)
from ledgerlake.llm.sketches import ShingleSketcher
from ledgerlake.sources.inputs import InputTables

# DuckDB equivalents of the queries that can be expressed in plain SQL, each named after its query.
SQL_FOLDER = Path(__file__).parent / "sql"

SURROGATE_KEY_SETTING = "spark.ledgerlake.surrogateSecret"


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for generating PII surrogates. The default is public, so use it only for testing."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "trial")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return InputTables(spark, sf_dir).table("documents")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given fold, used to hold it out of training for evaluation."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        InputTables(spark, sf_dir)
        .table("labels")
        .where(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, detail_col: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        detail_col,
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 13-grams shared with a benchmark item, and flag it if the overlap reaches 5%."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, sf_dir), InputTables(spark, sf_dir).table("benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 inner-product neighbours of every hundredth embedding, quantised in steps of 1/1024."""
    embeddings = (
        InputTables(spark, sf_dir)
        .table("embeddings")
        .where(search.is_finite(col("embedding")))
    )
    quantised = transform("embedding", lambda x: floor(x.cast("double") * 1024))
    vectors = embeddings.select("vec_id", quantised.alias("embedding"))
    return search.top_k(
        search.build_index(vectors), vectors.where(col("vec_id") % 100 == 0)
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive category and the matching sentences."""
    return licenses.scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("license_sentences", ",").alias("license_sentences"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample and shuffle the corpus at the same size, weighting sources by the square root of their character count."""
    docs = _read_documents(spark, sf_dir)
    return mixing.resample_documents(docs, mixing.repetition_rates(docs))


def pseudo_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model fitted on the whole corpus."""
    docs = _read_documents(spark, sf_dir)
    scored = language_model.score_likelihood(
        docs, language_model.fit_masked_model(docs)
    )
    return scored.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of the entities replaced."""
    pseudonymized = pii.pseudonymize_pii(
        _read_documents(spark, sf_dir), surrogate_key(spark)
    )
    kinds = array_join(sort_array(array_distinct("entities.kind")), ",")
    return pseudonymized.select(
        "doc_id",
        "text",
        size("entities").alias("n_entities"),
        kinds.alias("entity_kinds"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is toxic. A fifth of the documents are held out of training."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, sf_dir, "toxic", held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), held_out, 0.5, "toxic_sentences"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is high quality. A quarter are held out of training."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(2, 4)
    model = quality.fit_quality_model(
        docs, _read_training_labels(spark, sf_dir, "quality", held_out)
    )
    return _select_predictions(
        quality.score_quality(docs, model), held_out, 0.7, "compression_advantage"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's primary language and all detected languages. A quarter are held out of training."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(2, 4)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_profiles(docs.where(~held_out))
    )
    languages = array_join("languages.lang", ",").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.85 on five-word shingles) and whether it is kept."""
    return near_duplicates.near_duplicate_groups(
        _read_documents(spark, sf_dir), ShingleSketcher(threshold=0.85)
    )
