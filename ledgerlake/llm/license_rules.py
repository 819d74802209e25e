"""Licence scanner rules: normalisation patterns, sentence patterns and the sequences that identify each licence."""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Identifiers for unmatched sentences: UNKNOWN if the sentence contains a licence keyword, otherwise OTHER.
UNKNOWN, OTHER = "UNKNOWN", "OTHER"


@dataclass(frozen=True)
class LicenseRule:
    """A rule that detects a licence from consecutive sentence identifiers. A trailing `?` marks one as optional."""

    license: str
    category: str
    sentences: str


@dataclass(frozen=True)
class LicenseRuleSet:
    """Sentence patterns and rules, applied in order. Matched text is consumed, so later entries cannot match it.

    keywords: lowercase substrings used to prefilter sentences, so any text that `sentences` matches must contain
        one. A space matches any run of non-alphanumeric characters.
    spellings: (pattern, replacement) pairs applied to a lowercased sentence with single spaces between words.
    sentences: (identifier, pattern) pairs matched against normalised sentences. Identifiers consist of uppercase
        letters, underscores and digits, and patterns match whole words.
    """

    keywords: tuple[str, ...]
    spellings: tuple[tuple[str, str], ...]
    sentences: tuple[tuple[str, str], ...]
    rules: tuple[LicenseRule, ...]


_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "rights",
        "permission",
        "redistribut",
        "warrant",
        "public domain",
        "creative commons",
    ),
    *(
        "released",
        "distributed",
        "available under",
        "published under",
        "advertising",
        "misrepresented",
        "this notice",
    ),
    *(
        "subject to",
        "governed by",
        "modify it under",
        "endorse or promote",
        "is provided",
        "free software foundation",
    ),
)

_NORMALISATION_PATTERNS = (
    (r"licenc", "licens"),
    (r"\b(?:version |ver |v ?)(?=\d)", ""),
    (r"gplv?(?=\d)", "gpl "),
    (r"(?<=\d) 0\b", ""),
    (r"\baffero (?:general public license|gpl)", "agpl"),
    (r"\b(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"\bgeneral public license", "gpl"),
    (r"\bgnu (?=[al]?gpl)", ""),
    (r" as published by the free software foundation(?: either)?", ""),
    (r"(?: of the license)? or(?: at your option)? any later version", " or later"),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\bapache (?:software )?license", "apache"),
    (r"\bboost software license", "bsl"),
    (r"\b(\d) clause bsd", "bsd $1 clause"),
    (r"\bcreative commons(?: cc)?\b", "cc"),
    (r"\bcc attribution", "cc by"),
    (r"\bcc (?:zero|cc0)", "cc0"),
    (r"\bnon ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv(?:ative)?s", "nd"),
)

# Licences that a single sentence can grant by name, with their categories. Longer names must precede their prefixes.
_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "LGPL": ("3.0", "2.1", "2.0"),
    "GPL": ("3.0", "2.0", "1.0"),
}
_CREATIVE_COMMONS_CATEGORIES = {
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_NAMED_LICENSES = (
    *(
        (f"{family}-{version}{suffix}", "copyleft")
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
        for suffix in ("-or-later", "")
    ),
    *((family, "copyleft") for family in _GNU_VERSIONS),
    *(
        (f"CC-{terms}{version}", category)
        for terms, category in _CREATIVE_COMMONS_CATEGORIES.items()
        for version in ("-4.0", "-3.0", "")
    ),
    *((name, "copyleft") for name in ("MPL-2.0", "MPL-1.1", "EPL-2.0", "EPL-1.0")),
    *(
        (name, "permissive")
        for name in ("Apache-2.0", "BSD-3-Clause", "BSD-2-Clause", "BSD", "BSL-1.0")
    ),
    *((name, "permissive") for name in ("MIT", "ISC", "Zlib")),
    *((name, "public_domain") for name in ("CC0", "Unlicense")),
)

_GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|published|available|modify it) under|subject to|governed by"
    r"|spdx license identifier)(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)


def _sentence_identifier(name: str) -> str:
    return "UNDER_" + name.upper().replace("-", "_").replace(".", "_")


def _normalise_name(name: str) -> str:
    return name.lower().replace(".0", "").replace("-", " ").replace(".", " ")


# Patterns for the distinctive phrases in common licence texts.
_SENTENCE_PATTERNS = (
    ("DENIAL", rf"(?:not|never|no longer|isn t) {_GRANT_PATTERN}"),
    *(
        (_sentence_identifier(name), f"{_GRANT_PATTERN} {_normalise_name(name)}")
        for name, _ in _NAMED_LICENSES
    ),
    (
        "UNDER_UNLISTED",
        rf"licensed under|spdx license identifier|{_GRANT_PATTERN}(?: [a-z0-9]+){{1,6}} license",
    ),
    (
        "MIT_GRANT",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT_NOTICE",
        "this permission notice (?:including the next paragraph )?shall be included in all copies",
    ),
    (
        "ISC_GRANT",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    ),
    (
        "ISC_NOTICE",
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "BSD_GRANT",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BSD_SOURCE",
        "redistributions of source code must retain the (?:above )?copyright notice",
    ),
    (
        "BSD_BINARY",
        "redistributions in binary form must reproduce the (?:above )?copyright notice",
    ),
    (
        "BSD_ADVERTISING",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "BSD_ENDORSEMENT",
        "be used to endorse or promote products derived from this software without",
    ),
    (
        "ZLIB_GRANT",
        "permission is granted to anyone to use this software for any purpose including commercial",
    ),
    ("ZLIB_ORIGIN", "the origin of this software must not be misrepresented"),
    (
        "UNLICENSE_GRANT",
        "this is free and unencumbered software released into the public domain",
    ),
    ("DEDICATION", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("RESERVATION", "all rights reserved"),
    (
        "AS_IS",
        "(?:is provided(?: by(?: [a-z0-9]+){1,8}?)?|is distributed on an) as is|without any warranty",
    ),
    ("COPYRIGHT", r"copyright (?:c )?\d{4}"),
)

# "All rights reserved" immediately before a grant is part of the copyright line, not a separate licence.
_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "RESERVATION? BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "RESERVATION? BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "RESERVATION? BSD_GRANT BSD_SOURCE BSD_BINARY"
    ),
    LicenseRule("MIT", "permissive", "RESERVATION? MIT_GRANT MIT_NOTICE"),
    LicenseRule("MIT-0", "permissive", "RESERVATION? MIT_GRANT AS_IS"),
    LicenseRule("ISC", "permissive", "RESERVATION? ISC_GRANT ISC_NOTICE"),
    LicenseRule("0BSD", "permissive", "RESERVATION? ISC_GRANT AS_IS"),
    LicenseRule("Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN"),
    LicenseRule("Unlicense", "public_domain", "UNLICENSE_GRANT"),
    *(
        LicenseRule(name, category, f"RESERVATION? {_sentence_identifier(name)}")
        for name, category in _NAMED_LICENSES
    ),
    LicenseRule("Public-Domain", "public_domain", "DEDICATION"),
    *(
        LicenseRule("Unrecognised", "unknown", grant)
        for grant in ("UNDER_UNLISTED", "BSD_GRANT", "MIT_GRANT", "ISC_GRANT")
    ),
    LicenseRule("All-Rights-Reserved", "proprietary", "RESERVATION"),
)

COMMON_LICENSES = LicenseRuleSet(
    _KEYWORDS, _NORMALISATION_PATTERNS, _SENTENCE_PATTERNS, _RULES
)
