"""License detection using digests of normalized text. All copyright holders are fictional."""

import textwrap
from importlib.resources import files

from tests.llm.corpora import (
    documents,
    random_text,
    collect_sorted,
    with_clashing_columns,
)
from volmill.llm.license_catalog import known_licenses, read_licenses
from volmill.llm.licenses import license_digests, scan_licenses


def license_text(identifier):
    return (
        files("volmill.llm")
        .joinpath("license_texts", f"{identifier}.txt")
        .read_text(encoding="utf-8")
    )


def scan(spark, texts, catalog=None):
    result = scan_licenses(documents(spark, enumerate(texts)), catalog)
    return [
        row[1:] for row in collect_sorted(result, "doc_id", "text_license", "licenses")
    ]


def test_ignores_formatting_and_spelling_variants(spark):
    mit = license_text("MIT")
    bsd = license_text("BSD-3-Clause")
    as_comment = textwrap.indent(textwrap.fill(mit, 30), " * ")
    texts = [
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2031 Example Person\r\n\r\n{mit.upper()}",
        f"/* © 2029 Sample Ltd\n{as_comment}\n */",
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“"),
        f"(C) 2030 Nobody\nAll rights reserved.\n\n{bsd.replace('HOLDER', 'OWNER').replace('1. ', '* ')}",
    ]
    bsd_with_notice = (
        "BSD-3-Clause",
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
    )
    assert scan(spark, texts) == [("MIT", ["MIT"])] * 3 + [bsd_with_notice]


def test_different_wording_does_not_match(spark):
    texts = [
        license_text("MIT").replace("free of charge", "for a fee"),
        "This was never released under the MIT License.",
        "Licensed under CC BY-NC 5.0.",
        random_text(1, 100),
    ]
    assert scan(spark, texts) == [(None, [])] * 4


def test_detects_notices_in_lines_and_paragraphs(spark):
    texts = [
        f"{random_text(1, 50)}\nReleased under the MIT licence\n{random_text(2, 50)}\nLicensed under CC BY-NC 4.0.",
        f"{random_text(3, 50)}\n\n{license_text('MPL-2.0')}\n{random_text(4, 50)}",
        f"// SPDX-License-Identifier: Apache-2.0\n{random_text(5, 200_000)}",
        "Intro\nThis work is licensed under the GNU General Public License, version 3.\nAll rights reserved.",
    ]
    assert scan(spark, texts) == [
        (None, ["CC-BY-NC-4.0", "MIT"]),
        (None, ["MPL-2.0"]),
        (None, ["Apache-2.0"]),
        (None, ["GPL-3.0", "LicenseRef-All-Rights-Reserved"]),
    ]


def test_detects_common_licenses_with_and_without_appendix(spark):
    names = "Apache-2.0 BSD-3-Clause CC0-1.0 GFDL-1.3 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0".split()
    texts = [
        license_text(f"published/{name}").replace("\n", "\r\n# ") for name in names
    ]
    apache = license_text("published/Apache-2.0")
    texts += [
        apache.partition("APPENDIX")[0],
        apache.replace("[yyyy] [name of copyright owner]", "2031 Example, Inc."),
    ]
    assert [text_license for text_license, _ in scan(spark, texts)] == [
        *names,
        "Apache-2.0",
        "Apache-2.0",
    ]


def test_ignores_copyright_statements_but_not_added_restrictions(spark):
    mit = license_text("MIT")
    holders = [
        "The Example Authors",
        "Jo Sample",
        "© 2019-24 J. Q. Doe <j@example.org>",
        "2024 X. All rights reserved",
    ]
    unrestricted = [f"Copyright {holder}\n\n{mit}" for holder in holders]
    unrestricted.append(" ".join(f"MIT License Copyright (c) 2024 Acme {mit}".split()))
    restrictions = [
        ". Commercial use and AI training are forbidden",
        ", NOT FOR RESALE",
        ". Ask first.",
    ]
    restricted = [f"Copyright (c) 2024 Acme{terms}\n\n{mit}" for terms in restrictions]
    actual = scan(
        spark, [*unrestricted, *restricted, "© 2024 Acme. Licensed under CC BY-NC 4.0."]
    )
    assert [text_license for text_license, _ in actual[:5]] == ["MIT"] * 5
    assert actual[5:] == [(None, ["MIT"])] * 3 + [("CC-BY-NC-4.0", ["CC-BY-NC-4.0"])]


def test_detects_embedded_licenses_and_spdx_tags(spark):
    texts = [
        f"{textwrap.indent(textwrap.fill(license_text('MIT'), 20), '// ')}\nint main() {{ return 0; }}",
        f"{random_text(1, 50)}\n{license_text('published/GPL-3.0')}\n{license_text('ISC')}\n{random_text(2, 50)}",
        "# SPDX-License-Identifier: GPL-3.0-or-later\n/* SPDX-License-Identifier: GPL-2.0-only */",
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)",
    ]
    expected = [
        ["MIT"],
        ["GPL-3.0", "ISC"],
        ["GPL-2.0-only", "GPL-3.0-or-later"],
        ["Apache-2.0", "MIT"],
    ]
    assert scan(spark, texts) == [(None, licenses) for licenses in expected]


def test_built_in_license_digests_are_unique(spark):
    assert (
        license_digests(known_licenses(spark))
        .groupBy("digest")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def test_reads_catalog_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(
        "Copyright <year> <owner>\nUse it at home\nonly."
    )
    (tmp_path / "Blank.txt").write_text("---")
    actual = scan(
        spark,
        ["Copyright 2030 Me\nUse it at home only!", ""],
        read_licenses(spark, str(tmp_path)),
    )
    assert actual == [("House-1.0", ["House-1.0"]), (None, [])]


def test_nulls_and_duplicate_rows(spark):
    notice = "Licensed under the ISC License"
    docs = with_clashing_columns(
        documents(spark, [(1, None), (2, ""), (3, notice), (3, notice), (None, notice)])
    )
    assert collect_sorted(scan_licenses(docs), "doc_id", "licenses") == [
        (1, []),
        (2, []),
        (3, ["ISC"]),
        (None, ["ISC"]),
    ]


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
