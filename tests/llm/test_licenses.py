"""Tests for license detection. The copyright holders and the in-house license are fictional."""

from __future__ import annotations

import textwrap
from collections import Counter
from importlib.resources import files

import pytest
from pyspark.sql.functions import col, count_distinct

from habitscope.llm import licenses
from habitscope.llm.license_catalog import FULL_TEXTS, MIT
from habitscope.llm.licenses import (
    canonical_digest,
    build_default_catalog,
    scan_licenses,
)
from habitscope.llm.queries import document_licenses
from tests.frames import create_df, physical_plan, collect_sorted
from tests.llm.corpus import (
    documents,
    create_numbered_documents,
    make_edge_case_rows,
    read_parquet_rows,
)

LICENSE_ID_BY_NOTICE = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}
LICENSE_TEXT_BY_ID = {license_id: text for license_id, _, text in FULL_TEXTS}


def test_matches_equivalent_variants_but_not_modified_terms(spark):
    commented = textwrap.indent(
        textwrap.fill(MIT.replace("sublicense", "sub-licence"), 29), " * "
    )
    bulleted = (
        LICENSE_TEXT_BY_ID["BSD-3-Clause"].replace("1.", "*").replace("2.", "(b)")
    )
    bsd_variant = bulleted.replace(
        "COPYRIGHT HOLDER OR", "copyright\r\nowner or"
    ).replace(" and ", " & ")
    header = textwrap.indent(
        LICENSE_TEXT_BY_ID["MPL-2.0"].replace("http", "https"), "// "
    )
    cases = {
        f"MIT License\n\nCopyright (c) 2021 Jane Roe\n{MIT}": (
            ["MIT"],
            "permissive",
            True,
        ),
        f"/* © Example Ltd\n{commented.upper()}\n */": (["MIT"], "permissive", True),
        f"Copyright 1999 Acme.\nAll rights reserved.{bsd_variant}": (
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        f"{header}\nint main() {{}}": (["MPL-2.0"], "copyleft", False),
        "Hello.\n(c) 2020 Acme. Released under the MIT licence": (
            ["MIT"],
            "permissive",
            False,
        ),
        "x\n# SPDX-License-Identifier: GPL-2.0\nLicensed under CC BY-ND 4.0\nLicensed under GPLv2": (
            ["CC-BY-ND-4.0", "GPL-2.0"],
            "restricted",
            False,
        ),
        "Licensed under the GPL v. 3.": (["GPL-3.0"], "copyleft", True),
        "ALL RIGHTS RESERVED!": (
            ["LicenseRef-All-Rights-Reserved"],
            "proprietary",
            True,
        ),
        MIT.replace("without restriction", "with restriction"): ([], None, False),
        "This is not released under the MIT License.": ([], None, False),
    }
    scanned = collect_sorted(scan_licenses(create_numbered_documents(spark, cases)))
    assert [row[2:] for row in scanned] == list(cases.values())


def test_detects_embedded_license_text_regardless_of_line_wrapping(spark):
    cases = {}
    for license_id, license_text in LICENSE_TEXT_BY_ID.items():
        for body in (
            license_text,
            textwrap.fill(license_text, 24),
            " ".join(license_text.split()),
        ):
            header = textwrap.indent(
                f"Copyright 2020 Acme. All rights reserved.\n{body}", "# "
            )
            cases[f"#!/bin/sh\n{header}\necho hello"] = [license_id]
    cases |= {
        f"Our terms\n{MIT}\nBundled code\n{LICENSE_TEXT_BY_ID['ISC']}\nThanks.": [
            "ISC",
            "MIT",
        ],
        f"About\nCopyright (c) 2020 Acme {' '.join(MIT.split())}\nContact": ["MIT"],
        "Permission slips are due.\n" * 300 + MIT: ["MIT"],
        f"About\n{MIT.replace('free of charge', 'for some charge')}\nContact": [],
        f"About\n{MIT.rstrip()} Not for resale.\nContact": [],
        f"About\n{MIT[:-40]}": [],
    }
    scanned = collect_sorted(scan_licenses(create_numbered_documents(spark, cases)))
    assert [row[2] for row in scanned] == list(cases.values())
    assert not any(is_license_text for *_, is_license_text in scanned)


def test_rejects_catalog_with_too_many_license_texts(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_WORDINGS", 2)
    with pytest.raises(ValueError, match="at most 2 texts"):
        scan_licenses(documents(spark, []))


def test_no_digest_collisions_between_licenses(spark):
    grouped_by_digest = build_default_catalog(spark).groupBy(
        canonical_digest(col("text"))
    )
    assert (
        grouped_by_digest.agg(count_distinct("license_id").alias("n"))
        .filter("n > 1")
        .count()
        == 0
    )


def test_scans_edge_case_rows_with_custom_catalog(spark, at_scale):
    custom_licenses = [
        ("House", "internal", "two words"),
        ("Lax", "permissive", "Two-words"),
        ("No", "x", None),
    ]
    catalog_df = create_df(
        spark, custom_licenses, license_id="string", family="string", text="string"
    )
    scanned = scan_licenses(
        documents(spark, make_edge_case_rows()), catalog_df
    ).collect()
    assert Counter(row.doc_id for row in scanned) == Counter(
        {row[0] for row in make_edge_case_rows()}
    )
    assert {row.doc_id: row.licenses for row in scanned if row.licenses} == {
        4: ["House"]
    }
    assert scan_licenses(documents(spark, []), catalog_df).collect() == []


def test_detects_license_notices_in_sample_corpus(spark, medium_tables):
    scanned_df = document_licenses(spark, medium_tables)
    assert not any(
        operator in physical_plan(scanned_df) for operator in ("Python", "Arrow", "RDD")
    )
    expected = {
        row["doc_id"]: sorted(
            {
                LICENSE_ID_BY_NOTICE[line]
                for line in row["text"].split("\n")
                if line in LICENSE_ID_BY_NOTICE
            }
        )
        for row in read_parquet_rows(medium_tables)
    }
    assert any(expected.values())
    assert dict(collect_sorted(scanned_df, "doc_id", "licenses")) == expected


def test_detects_long_licenses_and_gnu_headers(spark):
    header_template = """Copyright (C) 2020 Acme

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {0}General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {0}General Public License for more details.

You should have received a copy of the GNU {0}General Public License
along with this program.  If not, see <http://www.gnu.org/licenses/>.
"""
    gnu_prefixes = {"GPL-3.0": "", "LGPL-3.0": "Lesser ", "AGPL-3.0": "Affero "}
    license_id_by_text = {
        header_template.format(prefix): license_id
        for license_id, prefix in gnu_prefixes.items()
    }
    for path in (files("habitscope.llm") / "license_texts").iterdir():
        license_id_by_text[path.read_text(encoding="utf-8")] = path.name.removesuffix(
            ".txt"
        )
    assert len(license_id_by_text) == 11

    families = {"Apache-2.0": "permissive", "CC0-1.0": "public_domain"}
    cases = {
        header_template.format("").replace("you can", "you cannot"): ([], None, False)
    }
    for text, license_id in license_id_by_text.items():
        expected = [license_id], families.get(license_id, "copyleft")
        cases[text] = (*expected, True)
        cases[f"#!/bin/sh\n{textwrap.indent(text, '# ')}\necho hello"] = (
            *expected,
            False,
        )
    scanned = collect_sorted(scan_licenses(create_numbered_documents(spark, cases)))
    assert [row[2:] for row in scanned] == list(cases.values())
