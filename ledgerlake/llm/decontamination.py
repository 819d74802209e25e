"""Benchmark decontamination using a prefix-filtered set similarity join, built only from DataFrame functions.

Benchmark items are split into sliding windows, each represented by its set of word shingles. A document span that
contains `needed` of a window's n shingles must contain one of any n - needed + 1 of them, so only that many, the
rarest in the corpus, are joined with the documents. Length and positional filters leave a few window-sized candidate
spans per joined shingle, and their containment is verified against the actual words.

The corpus is scanned twice, to count shingles and to join, and the candidate spans are the only corpus text that is
shuffled. The benchmark's shingle hashes are counted and broadcast; a benchmark with too many is processed in blocks.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_zip,
    asc_nulls_first,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ledgerlake.llm.frames import document_key, exclude_by_key
from ledgerlake.toolkit.joins import (
    BROADCAST_BYTE_LIMIT,
    broadcast_if_small,
    skew_safe_join,
    union_all,
)
from ledgerlake.toolkit.scratch import truncate_lineage

# Every ASCII character except digits and lowercase letters is a word separator.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Documents are split into segments of this many words before the join, so row size does not grow with text length.
_SEGMENT_WORDS = 512

# Estimated broadcast size of one shingle hash and its position.
_BYTES_PER_TOKEN = 64

_PROBE_COLUMNS = ["token", "offset", "length", "last_offset"]


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching benchmark text. The defaults require an exact 13-word match.

    window_words: consecutive item words per window; a shorter item, or every item if None, is a single window.
    shingle_words: words per shingle; a shorter window is a single shingle.
    min_containment: the fraction of a window's shingles that a document span of the same length must contain.
    max_shift: the maximum distance of a shingle from its window offset, to allow for inserted or deleted words.
    min_hit_share: the fraction of a document's words that matches must cover for it to be flagged as contaminated.
    """

    window_words: int | None = 13
    shingle_words: int = 3
    min_containment: float = 1.0
    max_shift: int = 0
    min_hit_share: float = 0.05

    def __post_init__(self) -> None:
        if not 0 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Measure each document's overlap with the benchmark `items` (item_id, text).

    Returns doc_id, n_words, n_hit (words covered by a match), item_ids (sorted), passages (ranges of matched words, as
    zero-based first_word and exclusive end_word) and contaminated. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased.

    Null or empty text has no words: such a document is clean and such an item matches nothing. Rows with the same
    id and text are deduplicated; other rows with a null or duplicate id are scored independently. An item with a
    null id counts towards n_hit but is omitted from item_ids. If `items` is empty, all documents are clean. Other
    columns are ignored.
    """
    return _score_contamination(docs, items, rule, block_bytes).drop("key")


def decontaminate(
    docs: DataFrame, items: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents flagged by `find_contamination`. Other rows, including duplicates, are unchanged."""
    contaminated = _score_contamination(docs, items, rule, BROADCAST_BYTE_LIMIT).where(
        "contaminated"
    )
    return exclude_by_key(docs, document_key(), contaminated.select("key"))


def _score_contamination(
    docs: DataFrame, items: DataFrame, rule: MatchRule, block_bytes: int
) -> DataFrame:
    windows = truncate_lineage(_build_item_windows(items, rule))
    n_prefix_tokens, max_length, widths = windows.agg(
        F.sum("prefix_size"), F.max("length"), collect_set("width")
    ).first()
    n_tokens = max(
        n_prefix_tokens or 1,
        _window_shingles(windows, rule).select("token").distinct().count(),
    )
    shingles = _document_shingles(
        docs, sorted(widths) or [rule.shingle_words], margin=max_length or 0
    )

    n_blocks = math.ceil(n_tokens * _BYTES_PER_TOKEN / block_bytes)
    block_matches = []
    for block in range(n_blocks):
        block_windows = windows.where(pmod("run", lit(n_blocks)) == block)
        prefixes = truncate_lineage(
            _prefix_tokens(_window_shingles(block_windows, rule), shingles)
        )
        candidates = truncate_lineage(
            _find_candidates(shingles, prefixes.select(_PROBE_COLUMNS).distinct(), rule)
        )
        block_matches.append(
            truncate_lineage(_verify_candidates(candidates, prefixes, rule))
        )
    return _aggregate_by_document(union_all(block_matches), rule)


def _split_words(text: Column) -> Column:
    is_ascii = octet_length(text) == F.length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return array_remove(split(coalesce(lowercased, lit("")), _SEPARATORS), "")


def _shingle_hash(words_col: str, position: Column, width: int) -> Column:
    """Hash the shingle at `position`, truncating it at the end of the array."""
    return xxhash64(*(get(words_col, position + offset) for offset in range(width)))


def _min_count_for_fraction(count: Column, fraction: float) -> Column:
    """Return ceil(count * fraction), using integer arithmetic to avoid floating-point error."""
    ratio = Fraction(fraction).limit_denominator(10**6)
    dividend = count.cast("long") * ratio.numerator + ratio.denominator - 1
    return call_function("div", dividend, lit(ratio.denominator))


def _build_item_windows(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each item's distinct windows, with their shingle counts and the number required for a match.

    Adjacent windows share most of their shingles, so `run` groups them into the same block.
    """
    n_words = size("words")
    length = least(n_words, lit(rule.window_words)) if rule.window_words else n_words
    windows = transform(
        sequence(lit(1), n_words - length + 1),
        lambda start: F.slice("words", start, length),
    )
    return (
        items.select("item_id", _split_words(col("text")).alias("words"))
        .where(n_words > 0)
        .select(
            "item_id",
            xxhash64("words").alias("text_hash"),
            posexplode(windows).alias("place", "window"),
        )
        .groupBy("item_id", "window")
        .agg(
            F.min(xxhash64("text_hash", floor(col("place") / _SEGMENT_WORDS))).alias(
                "run"
            )
        )
        .withColumn("length", size("window"))
        .withColumn("width", least("length", lit(rule.shingle_words)))
        .withColumn("last_offset", col("length") - col("width"))
        .withColumn(
            "needed",
            _min_count_for_fraction(col("last_offset") + 1, rule.min_containment),
        )
        .withColumn("prefix_size", col("last_offset") + 2 - col("needed"))
    )


def _document_shingles(docs: DataFrame, widths: list[int], margin: int) -> DataFrame:
    """Return one shingle hash per word position and width, with the surrounding `segment` starting at word `base`."""

    def base_offset(start: Column) -> Column:
        return greatest(start - margin, lit(0))

    def build_segment(start: Column) -> Column:
        words = F.slice("words", base_offset(start) + 1, _SEGMENT_WORDS + 2 * margin)
        return struct(
            start.alias("first"),
            base_offset(start).alias("base"),
            words.alias("segment"),
        )

    n_words = size("words")
    segments = transform(
        sequence(lit(0), greatest(n_words - 1, lit(0)), lit(_SEGMENT_WORDS)),
        build_segment,
    )
    last_position = greatest(
        least(col("first") + _SEGMENT_WORDS, "n_words") - 1, lit(0)
    )
    tokens = [
        _shingle_hash("segment", col("position") - col("base"), width)
        for width in widths
    ]
    return (
        docs.select(
            document_key().alias("key"), _split_words(col("text")).alias("words")
        )
        .select("key", n_words.alias("n_words"), segments.alias("segments"))
        .select("key", "n_words", inline_outer("segments"))
        .withColumn("position", explode(sequence("first", last_position)))
        .withColumn("token", explode(array(*tokens)))
    )


def _window_shingles(windows: DataFrame, rule: MatchRule) -> DataFrame:
    with_offsets = windows.withColumn(
        "offset", explode(sequence(lit(0), "last_offset"))
    )
    return with_offsets.withColumn(
        "token", _shingle_hash("window", col("offset"), rule.shingle_words)
    )


def _prefix_tokens(tokens: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return each window's rarest shingles by corpus frequency, with their offsets in the window."""
    benchmark_tokens = broadcast(tokens.select("token").distinct())
    counts = (
        shingles.join(benchmark_tokens, "token", "left_semi").groupBy("token").count()
    )
    by_frequency = Window.partitionBy("item_id", "window").orderBy(
        asc_nulls_first("count"), "token", "offset"
    )
    return (
        skew_safe_join(
            tokens.withColumn("window", array_join("window", " ")),
            counts,
            ["token"],
            "left",
        )
        .withColumn("rarity", row_number().over(by_frequency))
        .where(col("rarity") <= col("prefix_size"))
        .select(*_PROBE_COLUMNS, "item_id", "window", "needed")
    )


def _find_candidates(
    shingles: DataFrame, probes: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return each candidate span (`stretch`) and its `start`. A document's first position is kept even if unmatched."""
    position = col("position")
    aligned_start = col("position") - col("offset")
    min_start = greatest(
        aligned_start - rule.max_shift, position - col("last_offset"), lit(0)
    )
    max_start = least(
        aligned_start + rule.max_shift, position, col("n_words") - col("length")
    )
    is_long_enough = col("n_words") >= col("length")
    joined = shingles.join(
        broadcast(probes.withColumnRenamed("token", "probe")),
        [col("token") == col("probe"), is_long_enough, min_start <= max_start],
        "left",
    )
    is_matched = col("probe").isNotNull()
    span = F.slice("segment", col("start") - col("base") + 1, "length")
    return (
        joined.where(is_matched | (position == 0))
        .withColumn(
            "start", explode_outer(when(is_matched, sequence(min_start, max_start)))
        )
        .select(
            "key",
            "n_words",
            *_PROBE_COLUMNS,
            "start",
            span.alias("stretch"),
            (position == 0).alias("is_first"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, prefixes: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return (key, n_words, item_id, span) per match, plus a row with null item_id and span for every document."""
    last_offset = col("last_offset")
    width = col("length") - col("last_offset")

    def is_contained(offset: Column) -> Column:
        positions = sequence(
            greatest(offset - rule.max_shift, lit(0)),
            least(offset + rule.max_shift, last_offset),
        )
        return exists(
            positions,
            lambda i: F.slice("stretch", i + 1, width)
            == F.slice("window", offset + 1, width),
        )

    matches = (
        skew_safe_join(
            candidates,
            broadcast_if_small(prefixes).withColumn("window", split("window", " ")),
            _PROBE_COLUMNS,
        )
        .where(
            size(F.filter(sequence(lit(0), last_offset), is_contained)) >= col("needed")
        )
        .select("key", "n_words", "item_id", struct("start", "length").alias("span"))
    )
    return matches.unionByName(
        candidates.where("is_first").select("key", "n_words"), allowMissingColumns=True
    )


def _aggregate_by_document(matches: DataFrame, rule: MatchRule) -> DataFrame:
    def span_positions(span: Column) -> Column:
        return sequence(span["start"], span["start"] + span["length"] - 1)

    hit_positions = sort_array(
        array_distinct(flatten(transform(collect_set("span"), span_positions)))
    )
    aggregated = matches.groupBy("key", "n_words").agg(
        hit_positions.alias("hit"), sort_array(collect_set("item_id")).alias("item_ids")
    )
    n_hit = size("hit").cast("long")
    next_positions = transform("hit", lambda position: position + 1)
    passages = arrays_zip(
        array_except("hit", next_positions).alias("first_word"),
        array_except(next_positions, "hit").alias("end_word"),
    )
    return aggregated.select(
        "key",
        "key.doc_id",
        col("n_words").cast("long"),
        n_hit.alias("n_hit"),
        "item_ids",
        passages.alias("passages"),
        (
            (n_hit > 0)
            & (n_hit >= _min_count_for_fraction(col("n_words"), rule.min_hit_share))
        ).alias("contaminated"),
    )
