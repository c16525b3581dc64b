"""Tests for licence detection. The copyright holders and the in-house licence are fictional."""

import textwrap

import pyarrow as pa

from dockcast.llm import licences
from dockcast.llm.known_licences import licence_texts
from dockcast.llm.licences import find_licences, known_licences, with_licences
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_TEXTS, create_documents_df, table

TEXTS = {licence: text for licence, _, text in reversed(list(licence_texts()))}
KNOWN_LICENCES_SCHEMA = pa.schema(
    {"licence": pa.string(), "terms": pa.string(), "text": pa.string()}
)


def collect_licence_matches(spark, texts, licences_df=None):
    return collect_sorted_rows(
        find_licences(create_documents_df(spark, texts), licences_df).select(
            "doc_id", "licence", "scope"
        )
    )


def test_matching_ignores_case_punctuation_copyright_lines_and_spelling_variants(spark):
    commented = textwrap.indent(textwrap.fill(TEXTS["MIT"], 47), " * ").replace(
        "above ", "above\n * "
    )
    texts = [
        "The MIT Licence\r\n\r\nCopyright (c) 2031 Ada Example\r\n"
        + TEXTS["MIT"].replace("\n", "\r\n"),
        f"/*\n * © Example & Sons\n * (C) 1999-2031 Others\n{commented}\n */",
        TEXTS["MIT"].upper().replace('"', "”").replace("SUBLICENSE", "SUB-LICENCE"),
        "Copyright <year> <owner>\nAll rights reserved.\n"
        + TEXTS["BSD-3-Clause"].replace("HOLDER OR", "OWNER OR"),
        TEXTS["BSD-2-Clause"].replace("source and binary", "source & binary"),
    ]
    expected = ["MIT", "MIT", "MIT", "BSD-3-Clause", "BSD-2-Clause"]
    assert collect_licence_matches(spark, texts) == [
        (doc_id, name, "text") for doc_id, name in enumerate(expected)
    ]


def test_modified_licences_and_incidental_mentions_do_not_match(spark):
    texts = [
        TEXTS["MIT"].replace("free of charge", "for a fee"),
        TEXTS["MIT"] + "It shall not be used on Sundays.",
        "This work is not licensed under the MIT License.",
        "We wondered whether it was released under the MIT License or not.",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_licence_matches(spark, texts) == []


def test_detects_notices_anywhere_in_long_text(spark):
    filler = "Some words on a line.\n" * 100_000
    texts = [
        f"{filler}Released under the MIT License.",
        f"#!/bin/sh\n#{textwrap.indent(TEXTS['GPL-3.0'], '# ')}#\necho done",
        f"// SPDX-License-Identifier: Apache-2.0\n{filler}\nLicensed under CC BY-NC 4.0.\n",
    ]
    assert collect_licence_matches(spark, texts) == [
        (0, "MIT", "line"),
        (1, "GPL-3.0", "paragraph"),
        (2, "Apache-2.0", "line"),
        (2, "CC-BY-NC-4.0", "paragraph"),
    ]


def test_indefinite_article_is_not_parsed_as_part_of_licence_name(spark):
    texts = ["Licensed under a GPLv3 licence.", "Licensed under an AGPLv3 licence."]
    assert collect_licence_matches(spark, texts) == [
        (0, "GPL-3.0", "text"),
        (1, "AGPL-3.0", "text"),
    ]


def test_each_known_text_matches_only_its_own_licence(spark):
    licences_df = known_licences(spark)
    matches = find_licences(licences_df, id_col="licence")
    assert (
        matches.count()
        == matches.filter("doc_id = licence AND scope = 'text'").count()
        == licences_df.count()
    )


def test_annotates_every_row_with_licences_and_strictest_terms(spark):
    multi_licence_text = (
        "Released under the MIT License.\nwords\nAll rights reserved.\nLicense: MIT"
    )
    rows = [
        (None, "License: MIT"),
        (1, multi_licence_text),
        (2, None),
        (3, "License: ISC"),
        (3, "License: ISC"),
    ]
    documents = table(spark, DOCUMENTS, rows).selectExpr(
        "*", "'mine' AS digest", "'old' AS terms"
    )
    assert collect_sorted_rows(
        with_licences(documents).select(
            "doc_id", "licences", "terms", "n_matches", "digest"
        )
    ) == [
        (None, [], None, 0, "mine"),
        (1, ["LicenseRef-All-Rights-Reserved", "MIT"], "proprietary", 3, "mine"),
        (2, [], None, 0, "mine"),
        *[(3, ["ISC"], "permissive", 2, "mine")] * 2,
    ]
    assert with_licences(create_documents_df(spark, [])).collect() == []


def test_large_custom_licence_table_is_joined_without_broadcast(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(licences, "BROADCAST_DIGESTS", 0)
    custom_licences = [
        ("House", "internal", "For our organisation only."),
        ("Twin", None, "for our organization only"),
    ]
    licences_df = table(
        spark,
        KNOWN_LICENCES_SCHEMA,
        [*custom_licences, ("Blank", None, "..."), ("Missing", None, None)],
    )
    texts = ["FOR OUR ORGANIZATION ONLY", "", "Released under the MIT License."]
    assert collect_licence_matches(spark, texts, licences_df) == [
        (0, "House", "text"),
        (0, "Twin", "text"),
    ]
