"""Keyed, format-preserving surrogates for PII, generated with built-in DataFrame functions only."""

from __future__ import annotations

import hmac
import string
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    explode,
    left,
    length,
    lit,
    lpad,
    min_by,
    pmod,
    regexp_replace,
    regexp_substr,
    repeat,
    sequence,
    sha2,
    split,
    str_to_map,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from ledgerlake.llm.entities import NamePools, with_card_checksum, with_iban_checksum
from ledgerlake.llm.frames import Materializer
from ledgerlake.toolkit.joins import union_all

# Characters are replaced within their own alphabet, so hex codes stay hexadecimal and words stay pronounceable.
_CODE_ALPHABETS = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_CONSONANTS = "bcdfghjklmnpqrstvwxz"
_WORD_ALPHABETS = (
    string.digits,
    *("aeiouy", _CONSONANTS, "áàâäãåéèêëíîïóôöõøúùûü", "çčłñńřšśžź"),
    *("аеёиоуыэюя", "бвгджзклмнпрстфхцчшщ"),
    *("αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ"),
)

# Fallback for other scripts: the first and last character of a contiguous range of common letters.
_SCRIPT_RANGES = {
    "Cyrillic": "ая",
    "Greek": "αρ",
    "Armenian": "աֆ",
    "Hebrew": "את",
    "Arabic": "اغ",
    "Devanagari": "कन",
    "Thai": "กฮ",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Hangul": "가힣",
    "Han": "一龥",
}

# Parts preserved in a surrogate: the calling code, the card network, the country, the top-level domain, and
# gendered surname suffixes.
_PREFIX_PATTERNS = {
    "phone": r"^(?:\+[17]|\+\d\d|[01])",
    "card": r"^.",
    "iban": r"^....",
}
_SUFFIX_PATTERNS = {
    "email": r"\.[^.]+$",
    "name": r"(?<=.)(?:[ое]ва?|ина?|ск(?:ий|ая)|[οόηήαά]ς|ο[υύ]|ová|sk[ia]|[oe]va?|son|dóttir|[aая])$",
}

# Entities with no unused same-format surrogate after this many rounds get progressively longer candidates.
_FORMAT_PRESERVING_ROUNDS = 3
_FIRST_PROPOSALS, _LATER_PROPOSALS = 2, 16


def assign_surrogates(
    entities: DataFrame, key: str, pools: NamePools, materialize: Materializer
) -> DataFrame:
    """Return (kind, value, surrogate) for each distinct (kind, value) in `entities`.

    A given name found in `pools` maps to the next name of its pool in keyed order. All other entities get keyed random
    candidates. A candidate is rejected if it is a real value in the corpus or already assigned. If several entities
    generate the same one, only one gets it and the rest retry, so distinct entities never share a surrogate.
    """
    originals = materialize(entities.select("kind", "value").distinct())
    is_name = col("kind") == "name"
    round_result = originals.withColumn(
        "surrogate", when(is_name, _next_given_name(key, pools))
    )
    assigned = []
    for round_no in count():
        assigned.append(round_result.where(col("surrogate").isNotNull()))
        pending = round_result.where(col("surrogate").isNull())
        if pending.isEmpty():
            return union_all(assigned)
        reserved = (
            union_all(assigned).select("surrogate").union(originals.select("value"))
        )
        round_result = materialize(
            _run_assignment_round(pending, reserved, key, round_no)
        )


def _run_assignment_round(
    pending: DataFrame, reserved: DataFrame, key: str, round_no: int
) -> DataFrame:
    """Return each pending entity with its first candidate left after resolving collisions, or null."""
    reserved_candidates = reserved.withColumn("attempt", lit(-1))
    candidates = _generate_candidates(pending, key, round_no).unionByName(
        reserved_candidates, allowMissingColumns=True
    )
    deduplicated = candidates.groupBy("surrogate").agg(
        F.min(struct("attempt", "kind", "value")).alias("claim")
    )
    accepted = deduplicated.select("claim.*", "surrogate").where(col("attempt") >= 0)
    return (
        accepted.unionByName(pending, allowMissingColumns=True)
        .groupBy("kind", "value")
        .agg(min_by("surrogate", "attempt").alias("surrogate"))
    )


def _next_given_name(key: str, pools: NamePools) -> Column:
    names, successors = [], []
    for pool in pools.values():
        unique_names = {name.lower() for name in pool}
        ordered_names = sorted(
            unique_names,
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        if len(ordered_names) > 1:
            names += ordered_names
            successors += ordered_names[1:] + ordered_names[:1]
    return _map_literal(dict(zip(names, successors)))[col("value")]


def _map_literal(entries: dict[str, str]) -> Column:
    return str_to_map(
        lit("\n".join(map("\t".join, entries.items()))), lit("\n"), lit("\t")
    )


def _generate_candidates(pending: DataFrame, key: str, round_no: int) -> DataFrame:
    kind = col("kind")
    value = col("value")
    pad_count = max(0, round_no + 1 - _FORMAT_PRESERVING_ROUNDS)
    prefix, suffix = (
        regexp_substr(value, _map_literal(patterns)[kind])
        for patterns in (_PREFIX_PATTERNS, _SUFFIX_PATTERNS)
    )
    prefix = coalesce(prefix, lit(""))
    suffix = coalesce(suffix, lit(""))
    body = substring(
        value, length("head") + 1, length(value) - length("head") - length("tail")
    )
    padded = concat(repeat(left(body, lit(2)), pad_count), body)
    randomized = concat(
        "head",
        array_join(transform(split(padded, ""), _randomize_character), ""),
        "tail",
    )
    surrogate = (
        when(kind == "card", with_card_checksum(col("redrawn")))
        .when(kind == "iban", with_iban_checksum(col("redrawn")))
        .when(
            kind == "ipv4",
            _documentation_address() if pad_count else _randomize_ipv4_address(value),
        )
        .otherwise(col("redrawn"))
    )
    attempts = sequence(
        lit(0), lit((_LATER_PROPOSALS if round_no else _FIRST_PROPOSALS) - 1)
    )
    seed_input = concat_ws("\n", kind, lit(round_no), "attempt", value)
    return (
        pending.select(
            "kind",
            "value",
            prefix.alias("head"),
            suffix.alias("tail"),
            explode(attempts).alias("attempt"),
        )
        .withColumn(
            "seed", sha2(concat(lit(key), sha2(concat(lit(key), seed_input), 256)), 256)
        )
        .withColumn("redrawn", randomized)
        .select("kind", "value", "attempt", surrogate.alias("surrogate"))
    )


def _seeded_index(place: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64("seed", place), lit(num_choices)).cast("int")


def _randomize_character(character: Column, place: Column) -> Column:
    def sample_alphabet(alphabets: tuple[str, ...], default: Column) -> Column:
        replacements = (
            when(
                lit(alphabet).contains(character),
                substring(lit(alphabet), _seeded_index(place, len(alphabet)) + 1, 1),
            )
            for alphabet in alphabets
        )
        return coalesce(*replacements, default)

    def sample_range(first: str, last: str) -> Column:
        code_point = ord(first) + _seeded_index(place, ord(last) - ord(first) + 1)
        return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

    by_script = (
        when(character.rlike(rf"\p{{Is{script}}}"), sample_range(*bounds))
        for script, bounds in _SCRIPT_RANGES.items()
    )
    fallback = coalesce(
        when(character.rlike(r"\P{L}"), character), *by_script, sample_range("a", "z")
    )
    is_word = col("kind").isin("email", "name")
    return when(is_word, sample_alphabet(_WORD_ALPHABETS, fallback)).otherwise(
        sample_alphabet(_CODE_ALPHABETS, character)
    )


def _randomize_ipv4_address(address: Column) -> Column:
    """Randomize each octet, preserving its number of digits."""

    def randomize_octet(octet: Column, place: Column) -> Column:
        min_value, num_choices = (
            element_at(lit(values), length(octet))
            for values in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _seeded_index(place, num_choices)).cast("string")

    return array_join(transform(split(address, r"\."), randomize_octet), ".")


def _documentation_address() -> Column:
    """Fall back to the IPv6 documentation range when an IPv4 range is exhausted, since IPv4 cannot be padded."""
    return regexp_replace("seed", "^(....)(....)(....).*$", "2001:db8::$1:$2:$3")
