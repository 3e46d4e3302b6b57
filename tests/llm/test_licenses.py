"""Tests for license scanning. All copyright holders are fictitious."""

from __future__ import annotations

import textwrap
from hashlib import sha256

from crashlake.llm.license_catalog import LICENSE_TEXTS
from crashlake.llm.licenses import scan_licenses
from crashlake.session import create_small_dataframe
from tests.llm.corpus import documents, random_text
from tests.support.compare import collect_sorted
from tests.support.plans import get_physical_plan


def collect_license_findings(spark, texts, catalog_df=None):
    findings_df = scan_licenses(documents(spark, enumerate(texts)), catalog_df)
    assert not any(
        operator in get_physical_plan(findings_df) for operator in ("Python", "Arrow")
    )
    return [
        row[1:]
        for row in collect_sorted(
            findings_df.select("doc_id", "licenses", "whole_text_license")
        )
    ]


def test_matching_ignores_layout_spelling_and_copyright_lines_but_not_wording(spark):
    british_text = (
        LICENSE_TEXTS["MIT"]
        .replace("sublicense", "sub-licence")
        .replace("HOLDERS", "owners")
        .replace(" and ", " & ")
    )
    commented_text = textwrap.indent(
        textwrap.fill(british_text.swapcase(), 34), " * "
    ).replace("\n", "\r\n")
    bulleted_text = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "*")
        .replace("3.", "*")
    )
    texts = [
        f"MIT License\n\nCopyright (c) 2031 Nobody Ltd\n{LICENSE_TEXTS['MIT']}",
        f"/*\r\n * © 1999 Someone Else\r\n{commented_text}\r\n */",
        f"Copyright 2020, Nobody.\nAll rights reserved.\n{bulleted_text}",
        textwrap.fill(LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee")),
    ]
    assert collect_license_findings(spark, texts) == [
        (("MIT",), "MIT"),
        (("MIT",), "MIT"),
        (("BSD-3-Clause", "LicenseRef-All-Rights-Reserved"), "BSD-3-Clause"),
        ((), None),
    ]


def test_notices_match_only_whole_lines_or_paragraphs(spark):
    texts = [
        f"{random_text(1, 50_000)}\nLicensed under CC BY-NC 4.0.\n{random_text(2, 9)}\nSPDX-License-Identifier: MIT",
        f"{random_text(3, 20)}\n{LICENSE_TEXTS['GPL-3.0']}\n{random_text(4, 20)}",
        "It is not released under the MIT License.",
    ]
    assert collect_license_findings(spark, texts) == [
        (("CC-BY-NC-4.0", "MIT"), None),
        (("GPL-3.0",), None),
        ((), None),
    ]


def test_scans_edge_case_rows_with_custom_catalog(spark):
    catalog_rows = [
        ("B", "Use it freely!"),
        ("A", "use it, freely"),
        ("A", "use it, freely"),
        ("C", None),
        (None, "x"),
    ]
    catalog_df = create_small_dataframe(
        spark, [*catalog_rows, ("D", "...")], "license_id string, text string"
    )
    rows = [(1, None), (2, ""), (3, "USE IT FREELY"), (3, "USE IT FREELY"), (None, "x")]
    empty_digest, license_digest, x_digest = (
        sha256(text).hexdigest() for text in (b"", b"useitfreely", b"x")
    )
    assert collect_sorted(scan_licenses(documents(spark, rows), catalog_df)) == [
        (None, False, (), None, x_digest),
        (1, False, (), None, empty_digest),
        (2, False, (), None, empty_digest),
        (3, True, ("A", "B"), "A", license_digest),
    ]
    assert scan_licenses(documents(spark, []), catalog_df.limit(0)).isEmpty()
