"""Default catalogue for licence scans: standard notices and the full texts of common licences."""

from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from volmill.sources.values import create_local_dataframe

CATALOG_SCHEMA = StructType().add("license", StringType()).add("text", StringType())
RIGHTS_RESERVED = "All rights reserved."
SPDX_TAG = "SPDX-License-Identifier:"
# Text after this marker is an appendix on how to apply the licence, which copies often omit.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Maps SPDX identifiers to the licence names used in notices and titles.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "Unlicense": [],
    "Zlib": ["zlib License"],
}
# Licence families that notices cite by name and version.
VERSIONED_NAMES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "Apache": ("Apache License", ["1.1", "2.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
    "GPL": ("GNU General Public License", ["1.0", "2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.0", "2.1", "3.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
}
# GNU identifiers take a suffix that indicates whether later versions are allowed.
GNU_FAMILIES = ("AGPL", "GFDL", "GPL", "LGPL")
GNU_SUFFIXES = ("-only", "-or-later")
# The elements of Creative Commons licences, their valid combinations and their versions.
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}
# Subjects and verbs used to build notice prefixes.
NOTICE_SUBJECTS = ["", "This work is", "This project is", "This software is"]
NOTICE_VERBS = ["licensed", "released", "distributed"]


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    yield from LICENSE_NAMES.items()
    for family, (name, versions) in VERSIONED_NAMES.items():
        for version in versions:
            version_aliases = sorted({version, version.removesuffix(".0")})
            prefixes = [f"{name}, version ", f"{name} v", f"{name} ", f"{family} v"]
            yield f"{family}-{version}", [
                prefix + alias for prefix in prefixes for alias in version_aliases
            ]
    for kind in CC_KINDS:
        for version, jurisdiction in CC_VERSIONS.items():
            name = f"Creative Commons {'-'.join(CC_ELEMENTS[part] for part in kind.split('-'))} {version}"
            yield f"CC-{kind}-{version}", [
                f"{name} License",
                f"{name} {jurisdiction} License",
            ]


def _iter_notices() -> Iterator[tuple[str, str]]:
    yield "LicenseRef-All-Rights-Reserved", RIGHTS_RESERVED
    prefixes = [
        f"{subject} {verb} under"
        for subject in NOTICE_SUBJECTS
        for verb in NOTICE_VERBS
    ]
    for identifier, names in _iter_license_names():
        for suffix in (
            ("", *GNU_SUFFIXES) if identifier.startswith(GNU_FAMILIES) else ("",)
        ):
            yield identifier + suffix, f"{SPDX_TAG} {identifier}{suffix}"
        aliases = [
            identifier,
            *(f"{article} {name}" for name in names for article in ("the", "a")),
        ]
        yield from (
            (identifier, f"{prefix} {alias}.")
            for prefix in prefixes
            for alias in aliases
        )


def _read_license_texts(*subdirs: str) -> Iterator[tuple[str, str]]:
    for file in files(__package__).joinpath("license_texts", *subdirs).iterdir():
        if file.is_file():
            yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


def _iter_published_texts() -> Iterator[tuple[str, str]]:
    """Yield the official text of each licence, with and without its appendix."""
    for identifier, text in _read_license_texts("published"):
        yield identifier, text
        yield identifier, "".join(text.partition(END_OF_TERMS)[:2])


def _iter_full_texts() -> Iterator[tuple[str, str]]:
    """Yield each text in ``license_texts``, with and without its title and the "All rights reserved" line."""
    for identifier, body in _read_license_texts():
        templates = ["{}", "The {}", f"The {{}} ({identifier})"]
        for title in [
            "",
            *(
                template.format(name)
                for name in LICENSE_NAMES.get(identifier, [])
                for template in templates
            ),
        ]:
            yield identifier, f"{title}\n{body}"
            yield identifier, f"{title}\n{RIGHTS_RESERVED}\n{body}"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the default catalogue, with one row per variant: ``license`` (SPDX identifier) and ``text``."""
    return create_local_dataframe(
        spark,
        [*_iter_notices(), *_iter_full_texts(), *_iter_published_texts()],
        CATALOG_SCHEMA,
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of ``<identifier>.txt`` files, the layout used by the SPDX licence list."""
    texts = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    identifier = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return texts.select(identifier.alias("license"), F.col("value").alias("text"))
