"""Tests for licence scanning on handwritten variants of known licence texts."""

import textwrap
from importlib import resources

import pytest

from lessontally.llm import licenses
from lessontally.llm.license_texts import FULL_TEXTS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def test_variants_match_and_altered_terms_do_not(spark):
    # The copyright holders are fictitious.
    commented = textwrap.indent(
        textwrap.fill(MIT.replace("sublicense", "sub-licence"), 44), " * "
    )
    respelled = (
        BSD.replace("HOLDER", "OWNER")
        .replace("1.", "(a)")
        .replace("2.", "*")
        .replace(" and ", " & ")
    )
    cases = [
        (
            f"The MIT Licence\r\n\r\nCopyright (c) 2020 Example Ltd\r\n{MIT}",
            "MIT",
            ["MIT"],
        ),
        (f"/*\n * © 1999 Nobody\n{commented.upper()}\n */", "MIT", ["MIT"]),
        (f"(C) 2001 Example\n{respelled}", "BSD-3-Clause", ["BSD-3-Clause"]),
        (
            FULL_TEXTS["Apache-2.0"].replace("http:", "https:").replace('"', "”"),
            "Apache-2.0",
            ["Apache-2.0"],
        ),
        (FULL_TEXTS["0BSD"], "0BSD", ["0BSD"]),
        (MIT.replace("free of charge", "for a fee"), None, []),
        (MIT + "It shall be used for good.", None, []),
        (
            f"{prose(1, 40_000)}\nLicensed under CC BY-NC 4.0.\nLicense: MIT",
            None,
            ["CC-BY-NC-4.0", "MIT"],
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0-only",
            ["GPL-3.0-only"],
        ),
        ("This work is not released under the MIT License.", None, []),
    ]
    docs = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    result_df = licenses.scan_licenses(docs, licenses.load_known_licenses(spark))
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "text_license", "licenses")
        == expected
    )


def test_long_licenses_match_on_full_text(spark):
    license_dir = resources.files("lessontally.llm") / "whole_licenses"
    license_ids = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
    ]
    cases = [
        ((license_dir / f"{license_id}.txt").read_text(encoding="utf-8"), license_id)
        for license_id in license_ids
    ]
    apache = cases[0][0]
    cases += [(textwrap.indent(text, "# "), license_id) for text, license_id in cases]
    # The copyright holder and the altered term are fictitious.
    cases += [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2020 Example Ltd"),
            "Apache-2.0",
        ),
        (apache.partition("APPENDIX:")[0], "Apache-2.0"),
        (apache.replace("irrevocable", "revocable"), None),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    result_df = licenses.scan_licenses(docs, licenses.load_known_licenses(spark))
    assert dict(collect_sorted_tuples(result_df, "doc_id", "text_license")) == dict(
        enumerate(license_id for _, license_id in cases)
    )


@pytest.mark.parametrize("broadcast_bound", [0, 10])
def test_handles_edge_case_rows_with_custom_catalogue(
    spark, monkeypatch, broadcast_bound
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", broadcast_bound)
    license_rows = [
        ("B", "One, text!"),
        ("A", "ONE TEXT"),
        ("A", "one text"),
        ("Empty", "..."),
        ("Null", None),
    ]
    known_licenses_df = spark.createDataFrame(
        license_rows, "license_id string, text string"
    )
    result_df = licenses.scan_licenses(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), known_licenses_df
    )
    expected = [
        (doc_id, ["A"] if text == "one text" else []) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "licenses") == sorted(
        expected, key=repr
    )
    assert len(set(collect_sorted_tuples(result_df, "text_digest"))) == 5
