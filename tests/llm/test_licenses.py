"""Tests for license detection on reformatted license texts. The copyright holders are fictional."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from shelftrail.llm.license_texts import known_texts
from shelftrail.llm.licenses import scan_licenses
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
REPORT_COLUMNS = ["doc_id", "is_license_text", "licenses"]
FULL_TEXTS = {
    spdx_id: text for spdx_id, text in reversed(list(known_texts())) if len(text) > 180
}


def test_ignores_formatting_spelling_variants_and_copyright_lines(spark):
    docs, expected = [], []
    for spdx_id, text in FULL_TEXTS.items():
        variant = (
            text.replace("icense", "icence")
            .replace(" and ", " & ")
            .replace("HOLDER", "OWNER")
        )
        for width in range(40, 100, 3):
            lines = [
                line
                for paragraph in variant.split("\n\n")
                for line in textwrap.wrap(paragraph.strip(), width)
            ]
            body = "\r\n".join(
                " * " + re.sub(r"^\d\. ", "(b) ", line).swapcase() for line in lines
            )
            expected.append((len(docs), True, [spdx_id]))
            docs.append(
                (
                    len(docs),
                    f"/* Copyright (c) 2031 Wombat Ltd. All rights reserved.\n * © Numbat\n{body} */",
                )
            )
    assert len(FULL_TEXTS) == 11
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, docs)).select(REPORT_COLUMNS), expected
    )


def test_matches_only_whole_texts_paragraphs_and_lines(spark):
    cases = {
        FULL_TEXTS["MIT"].replace("free of charge", "for a fee"): (False, []),
        f"The MIT License (MIT)\n\nCopyright Wombat\n{FULL_TEXTS['MIT']}": (
            True,
            ["MIT"],
        ),
        "x\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.": (
            False,
            ["CC-BY-NC-4.0", "MIT"],
        ),
        f"{generate_text(1, 30)}\n\n# Licensed under the Apache\n# Licence, Version 2.0.\n\nx": (
            False,
            ["Apache-2.0"],
        ),
        f"{generate_text(1, 30)}\nCopyright 2031 Wombat. All rights reserved.": (
            False,
            ["LicenseRef-All-Rights-Reserved"],
        ),
        "x\nThis work is licensed under the GNU General Public License, version 3.": (
            False,
            ["GPL-3.0-only"],
        ),
        "It was never released under the MIT License.": (False, []),
    }
    report_df = scan_licenses(create_documents_df(spark, enumerate(cases))).select(
        REPORT_COLUMNS
    )
    assert_rows_equal(
        report_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_finds_full_license_texts_embedded_in_documents(spark):
    def embed_in_script(text, width):
        lines = (
            line
            for paragraph in text.split("\n\n")
            for line in ["", *textwrap.wrap(paragraph.strip(), width)]
        )
        return (
            "#!/bin/sh\n# Copyright 2031 Wombat\n"
            + "".join(f"# {line}\n" for line in lines)
            + "echo hello\n"
        )

    cases = {
        embed_in_script(text, width): [spdx_id]
        for spdx_id, text in FULL_TEXTS.items()
        for width in (60, 72, 99)
    }
    cases[
        embed_in_script(FULL_TEXTS["MIT"].replace("sublicense", "not sublicense"), 72)
    ] = []
    cases[embed_in_script(FULL_TEXTS["MIT"][:-30], 72)] = []
    bundled_ids = ["BSD-2-Clause", "BSD-3-Clause", "MIT"]
    cases[
        300
        * "".join(embed_in_script(FULL_TEXTS[spdx_id], 72) for spdx_id in bundled_ids)
    ] = bundled_ids
    report_df = scan_licenses(create_documents_df(spark, enumerate(cases))).select(
        REPORT_COLUMNS
    )
    assert_rows_equal(
        report_df,
        [(doc_id, False, licenses) for doc_id, licenses in enumerate(cases.values())],
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="needs the licence texts that Debian systems carry",
)
def test_identifies_long_licenses_by_digest(spark):
    cases = {}
    for filename, spdx_id in {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
    }.items():
        text = (SYSTEM_LICENSES_DIR / filename).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases[
            text.replace("[yyyy] [name of copyright owner]", "2031 Wombat").replace(
                "\n", "\r\n"
            )
        ] = (True, [spdx_id])
        cases[terms.upper()] = (True, [spdx_id])
        cases[f"{generate_text(1, 30)}\n{terms}\n{generate_text(2, 30)}"] = (
            False,
            [spdx_id],
        )
        cases[terms.replace("You may", "You may not", 1)] = (False, [])
    report_df = scan_licenses(create_documents_df(spark, enumerate(cases))).select(
        REPORT_COLUMNS
    )
    assert_rows_equal(
        report_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_handles_custom_catalogue_and_edge_cases(spark):
    entries = [
        ("Own", "Use it well."),
        ("Own", "USE IT WELL"),
        ("Twin", "use-it-well"),
        ("Blank", "..."),
        (None, "x"),
    ]
    catalogue_df = with_conflicting_columns(
        create_df(spark, "license string, text string", [*entries, ("Null", None)])
    )
    report_df = scan_licenses(
        create_documents_df(spark, [*make_edge_case_documents(), (1, "Use it, well!")]),
        catalogue_df,
    )
    unlicensed_rows = [
        (doc_id, False, []) for doc_id, _ in set(make_edge_case_documents())
    ]
    assert_rows_equal(
        report_df.select(REPORT_COLUMNS), [(1, True, ["Own", "Twin"]), *unlicensed_rows]
    )
    assert (
        report_df.where("doc_id = 1").first().digest
        == hashlib.sha256(b"useitwell").hexdigest()
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
