"""Near-duplicate detection with MinHash LSH bands, odd sketches and exact verification.

1. Sketch every text in one pass. Texts with identical shingle sets are deduplicated to their smallest id.
2. Treat sets that share a band as candidates. Odd sketches filter out dissimilar ones without shuffling any text.
3. Group the remaining candidates into clusters. Only their texts are shuffled, and edges are verified on full sets.
4. Compute the connected components of the verified edges.

Buckets and candidate clusters are never capped or expanded into pairs; see `linkage`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    struct,
    to_json,
    xxhash64,
)

from ledgerlake.llm.frames import (
    Materializer,
    unique_column_name,
    exclude_by_key,
    work_tables,
)
from ledgerlake.llm.linkage import BlockSize, find_spanning_edges
from ledgerlake.llm.sketches import ShingleSketcher
from ledgerlake.llm.tasks import apply_text_udf, text_as_bytes
from ledgerlake.toolkit.graphs import connected_components
from ledgerlake.toolkit.joins import broadcast_if_small, skew_safe_join
from ledgerlake.toolkit.scratch import truncate_lineage


def near_duplicate_groups(
    docs: DataFrame,
    sketcher: ShingleSketcher | None = None,
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each row's doc_id, n_shingles, component_id (its component's smallest id) and kept (doc_id is that id).

    By default, two documents are linked if their five-word shingle sets have a Jaccard similarity of at least 0.8.
    A null, empty or blank text has no shingles and no links. A row with a null id has no links either: its component
    is null and it is kept. Rows that share an id are treated as versions of one document, and their links are combined.
    Other columns are ignored, and an empty input returns no rows.
    """
    sketcher = sketcher or ShingleSketcher()
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketch = apply_text_udf(
        sketcher.sketch,
        "n_shingles long, fingerprint binary, bands array<long>, sketch binary",
    )
    with work_tables(docs.sparkSession) as materialize:
        sketches = materialize(
            texts.select("doc_id", sketch.alias("of_text")).select(
                "doc_id", "of_text.*"
            )
        )
        shingle_sets = materialize(_distinct_shingle_sets(sketches))
        candidate_edges = find_spanning_edges(
            _bucket_members(shingle_sets, materialize),
            sketcher.may_be_near,
            block_size,
            materialize,
        )
        candidates = _with_texts(connected_components(candidate_edges), texts)
        verified_edges = find_spanning_edges(
            candidates, sketcher.are_near, block_size, materialize
        )
        return truncate_lineage(
            _assign_component_ids(
                sketches,
                connected_components(
                    verified_edges.union(_exact_duplicate_edges(sketches, shingle_sets))
                ),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, sketcher: ShingleSketcher | None = None
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicate_groups` marks as kept, unchanged.

    Rows that share a kept id are deduplicated to the one whose text sorts last. Those are the only full rows shuffled,
    unless the list of ids to drop is too large to broadcast.
    """
    duplicate_ids = truncate_lineage(
        near_duplicate_groups(docs, sketcher)
        .where(col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    unique_docs = exclude_by_key(docs, col("doc_id"), duplicate_ids.select("doc_id"))
    temp_col = unique_column_name(docs, "repeated")
    multi_version_ids = duplicate_ids.where("kept").select(
        col("doc_id").alias(temp_col)
    )
    if multi_version_ids.isEmpty():
        return unique_docs
    versions = docs.join(
        broadcast_if_small(multi_version_ids),
        col("doc_id") == col(temp_col),
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("text"), to_json(struct("*")))
    )
    return unique_docs.union(
        versions.withColumn(temp_col, row_number)
        .where(col(temp_col) == 1)
        .drop(temp_col)
    )


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    return (
        sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            any_value("bands").alias("bands"),
            any_value("sketch").alias("payload"),
        )
    )


def _bucket_members(shingle_sets: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the members of each LSH bucket with multiple shingle sets, deduplicating buckets with the same members."""
    band_entries = shingle_sets.select("fingerprint", explode("bands").alias("group"))
    candidate_buckets = materialize(
        band_entries.groupBy("group")
        .agg(
            count("*").alias("count"), bit_xor(xxhash64("fingerprint")).alias("members")
        )
        .where(col("count") > 1)
        .groupBy("count", "members")
        .agg(F.min("group").alias("group"))
    )
    members = skew_safe_join(
        band_entries, broadcast_if_small(candidate_buckets), ["group"]
    )
    return members.join(shingle_sets, "fingerprint").select("group", "node", "payload")


def _with_texts(candidate_clusters: DataFrame, texts: DataFrame) -> DataFrame:
    members = broadcast_if_small(candidate_clusters).withColumnRenamed(
        "component", "group"
    )
    return (
        texts.select(col("doc_id").alias("node"), text_as_bytes().alias("payload"))
        .join(members, "node")
        .distinct()
    )


def _exact_duplicate_edges(sketches: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    canonical_nodes = broadcast_if_small(
        shingle_sets.where(col("copies") > 1).select("fingerprint", "node")
    )
    duplicates = skew_safe_join(sketches, canonical_nodes, ["fingerprint"]).where(
        col("doc_id") != col("node")
    )
    return duplicates.select(col("node").alias("src"), col("doc_id").alias("dst"))


def _assign_component_ids(sketches: DataFrame, components: DataFrame) -> DataFrame:
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    doc_components = skew_safe_join(components, min_ids, ["component"]).select(
        col("node").alias("doc_id"), "component_id"
    )
    component_id = coalesce("component_id", "doc_id")
    return sketches.join(doc_components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
