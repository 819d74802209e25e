from __future__ import annotations

from dataclasses import replace

import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.license_rules import COMMON_LICENSES
from ledgerlake.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_documents,
    preserves_clashing_columns,
    uses_python_udf,
    with_clashing_columns,
)

BSD_PREAMBLE = """ * Copyright (c) 2020 Some Body. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. No name may be used to endorse or promote products derived from
 *    this software without specific prior written permission.
"""

CASES = {
    "Some prose.\nReleased under the MIT License.": (["MIT"], "permissive"),
    "LICENCED UNDER THE APACHE LICENCE, VERSION 2.0": (["Apache-2.0"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Distributed under LGPLv2.1": (["LGPL-2.1"], "copyleft"),
    "# you can redistribute it and/or modify it under the terms of the GNU General\n# Public License as published by "
    "the Free Software Foundation; either version 2\n# of the License, or (at your option) any later version.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "This file is subject to the MPL 2.0.": (["MPL-2.0"], "copyleft"),
    "Use is governed by CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "You may modify it under the GPLv3.": (["GPL-3.0"], "copyleft"),
    "placed in the public\ndomain": (["Public-Domain"], "public_domain"),
    "Prices are subject to change. The town is governed by a council.": ([], "none"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 licence.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: BSD-3-Clause": (["BSD-3-Clause"], "permissive"),
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n\nThe above copyright notice "
    "and this permission notice shall be included in all copies.": (
        ["MIT"],
        "permissive",
    ),
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_PREAMBLE
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: (["All-Rights-Reserved", "Unrecognised"], "proprietary"),
    "Code is released under the MIT license. Art is licensed under CC BY-ND.": (
        ["MIT", "CC-BY-ND"],
        "restricted",
    ),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "Licensed under the Frobnicator Terms.": (["Unrecognised"], "unknown"),
    "This is not licensed under the MIT License.": ([], "none"),
    "They compared the MIT License with the GPL at MIT.": ([], "none"),
    "Plain words. " * 50_000
    + "Released under the ISC licence.": (["ISC"], "permissive"),
    "": ([], "none"),
    None: ([], "none"),
}

# Minimal forms of the known sentences, with no extra legal terms that could match the keyword prefilter.
GRANT_PHRASES = [
    *(
        f"{verb} under"
        for verb in (
            "licensed",
            "released",
            "distributed",
            "published",
            "available",
            "modify it",
        )
    ),
    *("subject to", "governed by", "SPDX license identifier"),
]
LICENSE_PHRASES = [
    *(f"{negation}{grant} MIT" for grant in GRANT_PHRASES for negation in ("", "not ")),
    *(
        f"subject to {rule.license}"
        for rule in COMMON_LICENSES.rules
        if " UNDER_" in rule.sentences
    ),
    "governed by the Frobnicator licence",
    "available as published by the Free Software Foundation under GPLv2",
    "permission is hereby granted free of charge to any person obtaining a copy",
    "this permission notice shall be included in all copies",
    "permission to use copy modify and distribute this software for any purpose with or without",
    "provided that the above copyright notice and this permission notice appear in all copies",
    "redistribution and use in source and binary forms with or without modification are permitted",
    "redistributions of source code must retain the copyright notice",
    "redistributions in binary form must reproduce the copyright notice",
    "all advertising materials mentioning features or use of this software must display",
    "be used to endorse or promote products derived from this software without",
    "permission is granted to anyone to use this software for any purpose including commercial",
    "the origin of this software must not be misrepresented",
    "this is free and unencumbered software released into the public domain",
    *("dedicated to the public domain", "all rights reserved", "copyright 2020"),
    *(
        "is provided as is",
        "is provided by the authors as is",
        "is distributed on an as is",
        "without any warranty",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = make_documents(
        spark,
        [*CASES, *CASES],
        [None] * 2 * len(CASES),
        licenses=["mine"] * 2 * len(CASES),
    )
    return scan_licenses(with_clashing_columns(docs)).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_declared_licenses(scanned, number):
    row = scanned[number]
    assert (row.licenses, row.license_category) == CASES[row.text]


def test_preserves_rows_and_columns_and_reports_matched_sentences(scanned):
    assert len(scanned) == 2 * len(CASES) and preserves_clashing_columns(scanned)
    matches = next(
        row.license_sentences
        for row in scanned
        if row.text == BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE
    )
    assert matches == [
        "COPYRIGHT",
        "RESERVATION",
        "BSD_GRANT",
        "BSD_SOURCE",
        "BSD_BINARY",
    ]


def test_keyword_prefilter_keeps_known_sentences_with_any_separator(spark):
    separators = (" ", "\n", "\r\n * ", " \t", "\u00a0", "-")
    docs = make_documents(
        spark,
        [phrase.replace(" ", sep) for phrase in LICENSE_PHRASES for sep in separators],
    )
    unfiltered = scan_licenses(docs, replace(COMMON_LICENSES, keywords=("",))).collect()
    assert {name for row in unfiltered for name in row.license_sentences} == set(
        dict(COMMON_LICENSES.sentences)
    )
    assert scan_licenses(docs).collect() == unfiltered


def test_empty_table(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_query_finds_all_license_statements_without_python_udfs(spark, larger_dir):
    result_df = queries.license_scan(spark, larger_dir)
    expected_df = spark.read.parquet(f"{larger_dir}/documents.parquet").where(
        "text RLIKE '(?i)licensed? |License|rights'"
    )
    assert not uses_python_udf(result_df)
    assert {row.doc_id for row in result_df.collect() if row.licenses} == {
        row.doc_id for row in expected_df.collect()
    }
