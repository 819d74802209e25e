"""PII detection patterns, and helpers to normalize and format entity mentions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    lpad,
    nullif,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    upper,
    when,
    zip_with,
)

NamePools = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender. Each name must appear in only one pool.
GIVEN_NAMES: NamePools = {
    ("latin", "female"): (
        "Alice Amelia Angela Anna Barbara Camille Carmen Catherine Claire Claudia Elena Elizabeth Emily Emma Fatima "
        "Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie María Mary "
        "Monika Nancy Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Christopher Daniel David Diego Edward François George Hans Henry Jacques "
        "James Javier John Joseph José Juan Jürgen Kevin Klaus Louis Luis Matthew Michael Miguel Mohammed Oliver Paul "
        "Pedro Peter Pierre Rahul Richard Robert Stefan Steven Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αγγελική Βασιλική Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra".split()
)

# Capitalised words that often follow a name without being part of it.
_NAME_STOPWORDS = "The This That And But For With From Was Has Had Will Said".split()

_CAPITALISED = r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?(?!\p{L})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = r"[0-9A-Fa-f]{1,4}"
_NUMBER_START = r"(?<!\d[.-])"
_NUMBER_END = r"(?![0-9A-Za-z]|[.-]\d)"

# Prefixes that introduce a credential. The prefix itself is not redacted.
_SECRET_PREFIX = (
    r"(?i:(?:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)[\"']? {0,3}[:=] {0,3}[\"']?|bearer )"
    r"|AKIA|ASIA(?=[0-9A-Z]{16})|gh[pousr]_|xox[abp]-|sk[-_](?:live_|test_)?(?=[\w-]{20})"
)
_SECRET = r"(?=[\w+/.-]{0,200}\d)[0-9A-Za-z][\w+/.-]{6,4096}[0-9A-Za-z]"
_EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+"
)
_IBAN = r"[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
_IPV6 = rf"(?<!:)(?:(?:{_HEX}:){{7}}{_HEX}|(?=\w{{4}}:)(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])"
_NUMBER_PATTERNS = {
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}|0\d(?:[ .]\d\d){4}"
    ),
}

# Fast path: most words are followed by another word and start no mention, so skip them without trying every pattern.
_PLAIN_WORD = r"[a-z]++(?<!bearer),? [a-z]"

ENTITY_KINDS = ("email", "secret", *_NUMBER_PATTERNS, "iban", "ipv6", "name")

# Entity kinds that are separator-insensitive and case-insensitive, respectively.
_LAID_OUT = ("card", "ssn", "phone", "iban")
_CASELESS = ("email", "ipv6", "name")
_SIGNIFICANT_CHARS = "0-9A-Z+"


def extract_name_words(text: Column, pools: NamePools) -> Column:
    """Extract the words of full names, matched as a title or known given name plus one or two capitalised words."""
    titles = "|".join(_TITLES)
    given_names = "|".join(name for pool in pools.values() for name in pool)
    name_part = rf"(?!(?:{'|'.join(_NAME_STOPWORDS)}|\1)(?!\p{{L}})){_CAPITALISED}"
    precheck = r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})(?<!\p{L})"
    full_name = rf"{precheck}((?:{titles})\.?|{given_names}) (?:\p{{Lu}}\. )?{name_part}(?: {name_part})?"
    matches = array_join(regexp_extract_all(text, lit(full_name), 0), " ")
    return array_except(regexp_extract_all(matches, lit(_CAPITALISED), 0), lit(_TITLES))


def mention_pattern(names: Column) -> Column:
    """Build a regex with a named group per entity kind, plus a `lead` group for the credential prefix.

    Words in `names` match wherever they are capitalised, so standalone surnames are also detected.
    """
    number_groups = "|".join(
        f"(?<{kind}>{pattern})" for kind, pattern in _NUMBER_PATTERNS.items()
    )
    static_pattern = (
        rf"(?<![0-9A-Za-z])(?!{_PLAIN_WORD})"
        rf"(?:(?<email>{_EMAIL})|(?<lead>{_SECRET_PREFIX})(?<secret>{_SECRET})"
        rf"|(?=[\d+(]){_NUMBER_START}(?:{number_groups}){_NUMBER_END}|(?<iban>{_IBAN})|(?<ipv6>{_IPV6})"
    )
    name_pattern = coalesce(nullif(array_join(names, "|"), lit("")), lit("(?!)"))
    return concat(
        lit(static_pattern + r"|(?=\p{Lu})(?<!\p{L})(?<name>(?iu:"),
        name_pattern,
        lit(r"))(?!\p{L}))"),
    )


def normalize_entity(kind: Column, mention: Column) -> Column:
    """Return the canonical form of a mention, or null for a card number or IBAN with an invalid checksum."""
    stripped = regexp_replace(mention, f"[^{_SIGNIFICANT_CHARS}]", "")
    return (
        when(kind == "card", when(stripped == with_card_checksum(stripped), stripped))
        .when(kind == "iban", when(stripped == with_iban_checksum(stripped), stripped))
        .when(kind.isin(*_LAID_OUT), stripped)
        .when(kind.isin(*_CASELESS), lower(mention))
        .otherwise(mention)
    )


def format_like_mention(value: Column, kind: Column, mention: Column) -> Column:
    """Format `value` with the separators or letter case of a mention of the same kind."""

    def match_case(template_char: Column, char: Column) -> Column:
        return when(template_char != lower(template_char), upper(char)).otherwise(char)

    chars = split(value, "")
    with_separators = zip_with(
        split(mention, f"[{_SIGNIFICANT_CHARS}]"),
        chars,
        lambda sep, char: concat_ws("", sep, char),
    )
    return (
        when(kind.isin(*_LAID_OUT), array_join(with_separators, ""))
        .when(
            kind.isin(*_CASELESS),
            array_join(zip_with(split(mention, ""), chars, match_case), ""),
        )
        .otherwise(value)
    )


def with_card_checksum(digits: Column) -> Column:
    """Replace the last digit with the Luhn check digit of the preceding digits."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (2 - index % 2)
        return when(value > 9, value - 9).otherwise(value)

    payload = regexp_replace(digits, ".$", "")
    total = aggregate(
        transform(split(reverse(payload), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def with_iban_checksum(iban: Column) -> Column:
    """Replace the third and fourth characters of an IBAN with valid mod-97 check digits."""

    def mod97_step(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(iban, "^(..)..(.*)$", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), mod97_step) * 100 % 97
    return overlay(iban, lpad((98 - remainder).cast("string"), 2, "0"), 3, 2)
