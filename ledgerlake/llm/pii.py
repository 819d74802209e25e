"""Replace PII with surrogate values, using only built-in DataFrame functions.

A single pass extracts the mentions from all texts. Each distinct entity is assigned a collision-free surrogate (see
`surrogates`), so an entity is replaced consistently across the corpus and different entities stay distinct. The
surrogates are then joined back, and only texts that contain mentions are split again to apply the replacements.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    get,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from ledgerlake.llm.entities import (
    GIVEN_NAMES,
    ENTITY_KINDS,
    NamePools,
    normalize_entity,
    mention_pattern,
    extract_name_words,
    format_like_mention,
)
from ledgerlake.llm.frames import document_key, unique_column_name, work_tables
from ledgerlake.llm.surrogates import assign_surrogates
from ledgerlake.toolkit.joins import broadcast_if_small, fits_broadcast, skew_safe_join
from ledgerlake.toolkit.scratch import truncate_lineage

# A split text repeats this layout: a plain-text segment, then one slot per entity kind, empty except for the match.
_STRIDE = len(ENTITY_KINDS) + 1


def pseudonymize_pii(
    docs: DataFrame,
    key: str,
    pools: NamePools = GIVEN_NAMES,
    spans: str | None = "entities",
) -> DataFrame:
    """Replace PII in `text` with surrogates and list the replacements in the column named by `spans`.

    Detects e-mail and IP addresses, phone, card, bank account and social security numbers, credentials, and names
    that begin with a title or a given name from `pools`. Each span holds the 1-based start and length in the original
    text, the entity kind and the surrogate. `key` is visible in query plans, and anyone who knows it can test guesses
    at the original values.

    Texts without PII, including null and empty ones, are unchanged and get an empty list. All other columns and all
    rows are preserved, including rows with null or duplicate ids.
    """
    join_key_col = unique_column_name(docs, "joined_key")
    mentions_col = unique_column_name(docs, "found")
    with work_tables(docs.sparkSession) as materialize:
        mentions = materialize(_extract_mentions(docs, pools))
        surrogates = assign_surrogates(
            mentions.where(col("value").isNotNull()), key, pools, materialize
        )
        replacements = truncate_lineage(
            _group_replacements_by_document(mentions, surrogates)
        ).toDF(join_key_col, mentions_col)
    if fits_broadcast(
        replacements.select(join_key_col, to_json(mentions_col).alias(mentions_col))
    ):
        replacements = broadcast(replacements)

    plain_segments = F.filter(_split_on_mentions(pools), lambda _, i: i % _STRIDE == 0)
    interleaved = zip_with(
        plain_segments,
        mentions_col,
        lambda prefix, mention: concat_ws("", prefix, mention["surrogate"]),
    )
    updates = {
        "text": when(col(mentions_col).isNull(), col("text")).otherwise(
            array_join(interleaved, "")
        )
    }
    if spans:
        updates[spans] = F.filter(
            coalesce(mentions_col, array()), lambda mention: mention["kind"].isNotNull()
        )
    joined = docs.join(replacements, document_key() == col(join_key_col), "left")
    return joined.withColumns(updates).drop(join_key_col, mentions_col)


def _split_on_mentions(pools: NamePools) -> Column:
    text, delimiter = col("text"), uuid.uuid4().hex
    replacement = delimiter.join(
        ["${lead}", *(f"${{{kind}}}" for kind in ENTITY_KINDS), ""]
    )
    return split(
        regexp_replace(
            text, mention_pattern(extract_name_words(text, pools)), lit(replacement)
        ),
        delimiter,
    )


def _extract_mentions(docs: DataFrame, pools: NamePools) -> DataFrame:
    """Return one row per mention, with its document key, ordinal position and preceding plain-text length (`gap`)."""

    def build_mention_struct(offset: Column) -> Column:
        gap = F.length(get("pieces", offset))
        by_kind = F.slice("pieces", offset + 2, len(ENTITY_KINDS))
        return struct(gap.alias("gap"), by_kind.alias("by_kind"))

    offsets = sequence(lit(0), size("pieces") - 2, lit(_STRIDE))
    mention_structs = when(size("pieces") > 1, transform(offsets, build_mention_struct))
    mention = array_join("found.by_kind", "")
    kind = element_at(
        lit(list(ENTITY_KINDS)), array_position("found.by_kind", mention).cast("int")
    )
    return (
        docs.select(
            document_key().alias("key"), _split_on_mentions(pools).alias("pieces")
        )
        .select("key", posexplode(mention_structs).alias("place", "found"))
        .select(
            "key", "place", "found.gap", kind.alias("kind"), mention.alias("mention")
        )
        .withColumn("value", normalize_entity(col("kind"), col("mention")))
    )


def _group_replacements_by_document(
    mentions: DataFrame, surrogates: DataFrame
) -> DataFrame:
    """Collect each document's spans in order. A mention that is not a valid entity gets a null kind and keeps its text."""
    kind = col("kind")
    mention = col("mention")
    is_entity = col("value").isNotNull()
    length = F.length(mention)
    end = F.sum(col("gap") + length).over(Window.partitionBy("key").orderBy("place"))
    span = struct(
        (end - length + 1).alias("start"),
        length.alias("length"),
        when(is_entity, kind).alias("kind"),
        when(is_entity, format_like_mention(col("surrogate"), kind, mention))
        .otherwise(mention)
        .alias("surrogate"),
    )
    return (
        skew_safe_join(
            mentions.distinct(),
            broadcast_if_small(surrogates),
            ["kind", "value"],
            "left",
        )
        .select("key", span.alias("span"))
        .groupBy("key")
        .agg(sort_array(collect_list("span")))
    )
