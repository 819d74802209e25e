"""Build a training mixture: language filtering, deduplication, decontamination, PII pseudonymization and resampling.

Each stage takes (spark, docs, sf_dir), processes the previous stage's output, and is materialized before the next runs.
All stages except the last preserve their input columns. See the operator docstrings for edge-case handling; an empty
input produces an empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerlake.llm import decontamination, language_id, mixing, near_duplicates, pii
from ledgerlake.llm.frames import work_tables
from ledgerlake.llm.queries import surrogate_key
from ledgerlake.sources.inputs import InputTables
from ledgerlake.toolkit.scratch import new_scratch_path, materialize_to_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or where no language learned from the `lang` column covers half the text."""
    return language_id.filter_by_language(docs, language_id.fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the benchmark table in `sf_dir`."""
    return decontamination.decontaminate(
        docs, InputTables(spark, sf_dir).table("benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`."""
    pseudonymized_df = pii.pseudonymize_pii(docs, surrogate_key(spark), spans=None)
    return pseudonymized_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, weighting each source by the square root of its size."""
    return mixing.resample_documents(docs, mixing.repetition_rates(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture from the documents in `sf_dir`. Only the final output remains in shared storage."""
    docs = InputTables(spark, sf_dir).table("documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with work_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_path(
            final_stage(spark, docs, sf_dir), new_scratch_path(spark, "mixture")
        )
