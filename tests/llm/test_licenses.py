import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from eventpulse.llm.license_catalog import LONG_LICENSE_DIGESTS, build_license_catalog
from eventpulse.llm.licenses import identify_licenses, compute_license_digests
from tests.llm.support import by_id, corpus, make_edge_case_rows, generate_text, table

# Debian and its derivatives install the full texts of long licenses here.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


@pytest.fixture(scope="module")
def catalog(spark):
    return build_license_catalog(spark)


def read_license_text(name: str) -> str:
    return files("eventpulse.llm").joinpath("license_texts", f"{name}.txt").read_text()


def test_license_matching_ignores_only_non_substantive_changes(spark, catalog):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    # The copyright holders are fictional.
    cases = {
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Example Person\n\n{mit}": "MIT",
        textwrap.indent(textwrap.fill(mit.upper(), 41), " * ").replace(
            "\n", "\r\n"
        ): "MIT",
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“"): "MIT",
        f"# © Example Org\n# All rights reserved.\n{bsd}": "BSD-3-Clause",
        bsd.replace("1. ", "(a) ").replace("2. ", "* "): "BSD-3-Clause",
        bsd.replace("HOLDER OR", "OWNER OR"): "BSD-3-Clause",
        bsd.replace(
            "name of the copyright holder", "name of Example\nOrg, Inc."
        ): "BSD-3-Clause",
        mit.replace("free of charge", "for a fee"): None,
        f"{mit}\nThe Software shall be used for good.": None,
    }
    result = by_id(identify_licenses(corpus(spark, list(cases)), catalog))
    assert [result[n]["license"] for n in range(len(cases))] == list(cases.values())
    assert result[3]["licenses"] == ["BSD-3-Clause"]
    assert result[0]["digest"] != result[1]["digest"] == result[2]["digest"]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="The published texts aren't installed."
)
def test_identifies_long_licenses_with_and_without_appendix(spark, catalog):
    cases = {}
    for license_id in LONG_LICENSE_DIGESTS:
        text = (
            SYSTEM_LICENSES_DIR
            / license_id.removesuffix(".0-only").removesuffix("-only")
        ).read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        cases |= dict.fromkeys(
            [text, terms + end_marker, textwrap.indent(terms.upper(), "// ")],
            license_id,
        )
        cases[text.replace(" not ", " ", 1)] = None
    result = by_id(identify_licenses(corpus(spark, list(cases)), catalog))
    assert [result[n]["license"] for n in range(len(cases))] == list(cases.values())


def test_notices_match_whole_lines_or_paragraphs_among_edge_case_rows(spark, catalog):
    notices = {
        "Released under the MIT License.": ["MIT"],
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0-only"
        ],
        "Licensed under CC BY-NC 4.0.\n// SPDX-License-Identifier: ISC": [
            "CC-BY-NC-4.0",
            "ISC",
        ],
        "All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        f"\n{read_license_text('MPL-2.0_header')}": ["MPL-2.0"],
        "Not released under the MIT License.": [],
    }
    docs = [
        (n, f"{generate_text(n, 40)}\n{notice}\n{generate_text(0, 9)}")
        for n, notice in enumerate(notices, 10)
    ]
    result = by_id(
        identify_licenses(table(spark, docs + make_edge_case_rows()), catalog)
    )
    expected = dict(enumerate(notices.values(), 10)) | {
        i: [] for i, _ in make_edge_case_rows()
    }
    assert {i: row["licenses"] for i, row in result.items()} == expected
    assert {row["license"] for row in result.values()} == {None}


def test_custom_catalog_with_edge_case_entries(spark):
    entries = [
        ("B", "Do as you like."),
        ("A", "do as you LIKE"),
        (None, "x"),
        ("C", None),
        ("D", "--"),
    ]
    catalog = compute_license_digests(
        spark.createDataFrame(entries, "license string, text string")
    )
    result = by_id(
        identify_licenses(corpus(spark, ["Do as\nyou like!", "x", ""]), catalog)
    )
    assert [result[n]["licenses"] for n in range(3)] == [["A"], [], []]
    assert identify_licenses(corpus(spark, []), catalog.limit(0)).isEmpty()


def test_physical_plans_contain_no_python_operators(spark, catalog, sample, capsys):
    catalog.explain()
    identify_licenses(
        spark.read.parquet(f"{sample}/documents.parquet"), catalog
    ).explain()
    plans = capsys.readouterr().out
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas", "RDD"))
