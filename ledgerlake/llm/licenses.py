"""Rule-based licence scanning, using only DataFrame functions and no shuffle.

Each text is split into sentences, which are normalised and mapped to the identifiers of known licence sentences. The
identifier sequence is then matched against ordered rules (based on German, Manabe and Inoue, 2010). Mentioning a
licence is not enough to match: a rule requires a granting sentence, or the clauses of the licence text in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from ledgerlake.llm.frames import unique_column_name
from ledgerlake.llm.license_rules import (
    CATEGORIES,
    COMMON_LICENSES,
    OTHER,
    UNKNOWN,
    LicenseRule,
    LicenseRuleSet,
)

# A sentence ends at a full stop followed by whitespace (except in the version prefix "v.") or at a line with no words.
# A single line break is not a boundary, because licence texts are hard-wrapped.
_SENTENCE_END = r"\.(?<!\b[vV]\.)[\"')]?\s|\n[^\p{L}\p{N}\n]{0,80}\n"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"


def scan_licenses(
    docs: DataFrame, rule_set: LicenseRuleSet = COMMON_LICENSES
) -> DataFrame:
    """Detect the licences declared in each text, adding or replacing the following columns.

    licenses: distinct SPDX-style names in order of appearance; `Unrecognised` for a grant with no complete rule match.
    license_category: the most restrictive category among those licences, or `none`.
    license_sentences: the identifiers of the text's licence-related sentences, in order, as evidence.

    Each row is scanned independently and in full, so duplicate rows are preserved and ids are not used. A null or
    empty text has no licences.
    """
    lower_col = unique_column_name(docs, "lowered")
    sequence_col = unique_column_name(docs, "sequence")
    identifiers = transform(
        split(lower_col, _SENTENCE_END),
        lambda sentence: _sentence_identifiers(sentence, rule_set),
    )
    tagged_sequence = _apply_replacements(
        col(sequence_col),
        ((_rule_pattern(rule), f"[{rule.license}]") for rule in rule_set.rules),
    )
    return (
        docs.withColumn(lower_col, lower("text"))
        .withColumn(
            sequence_col,
            when(
                _has_license_keyword(col(lower_col), rule_set),
                array_join(identifiers, ""),
            ).otherwise(""),
        )
        .withColumn(
            "licenses",
            array_distinct(regexp_extract_all(tagged_sequence, lit(r"\[([^\]]+)\]"))),
        )
        .withColumn("license_category", _strictest_category(col("licenses"), rule_set))
        .withColumn(
            "license_sentences",
            array_remove(regexp_extract_all(sequence_col, lit(r"<(\w+)>")), OTHER),
        )
        .drop(lower_col, sequence_col)
    )


def _has_license_keyword(lower_text: Column, rule_set: LicenseRuleSet) -> Column:
    return reduce(
        or_, (_contains_keyword(lower_text, keyword) for keyword in rule_set.keywords)
    )


def _contains_keyword(lower_text: Column, keyword: str) -> Column:
    """Check for the keyword, allowing any word separators. A substring prefilter skips the regex for most texts."""
    words = keyword.split(" ")
    has_longest_word = lower_text.contains(max(words, key=len))
    return (
        has_longest_word & lower_text.rlike(_WORD_SEPARATOR.join(map(re.escape, words)))
        if len(words) > 1
        else has_longest_word
    )


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    return reduce(
        lambda acc, replacement: regexp_replace(acc, *replacement), replacements, text
    )


def _sentence_identifiers(sentence: Column, rule_set: LicenseRuleSet) -> Column:
    """Map a lowercased sentence to one or more `<IDENTIFIER>` tags. Fragments such as list numbers produce none."""
    cleaned = trim(regexp_replace(sentence, _WORD_SEPARATOR, " "))
    tag_replacements = [
        (rf"\b(?:{pattern})\b", f"<{identifier}>")
        for identifier, pattern in rule_set.sentences
    ]
    cleanup_replacements = [(r"(^|>)[^<]+", "$1"), (r"^$", f"<{UNKNOWN}>")]
    return (
        when(
            _has_license_keyword(sentence, rule_set),
            _apply_replacements(
                cleaned, [*rule_set.spellings, *tag_replacements, *cleanup_replacements]
            ),
        )
        .when(sentence.rlike(r"\p{L}{2}"), f"<{OTHER}>")
        .otherwise("")
    )


def _rule_pattern(rule: LicenseRule) -> str:
    tags = rule.sentences.split()
    return "".join(
        f"(?:<{tag[:-1]}>)?" if tag.endswith("?") else f"<{tag}>" for tag in tags
    )


def _strictest_category(licenses: Column, rule_set: LicenseRuleSet) -> Column:
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in rule_set.rules}
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    max_rank = array_max(transform(licenses, lambda name: rank_map[name]))
    return get(lit(list(CATEGORIES)), coalesce(max_rank, lit(0)))
