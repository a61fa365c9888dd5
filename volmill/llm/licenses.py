"""Detect licences by the SHA-256 digest of their canonical form.

Canonicalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, comment markers, list
numbers, copyright statements and spelling variants. Everything else is significant, so a licence with one word
changed, or a sentence that only mentions a licence, does not match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volmill.llm.columns import let, text_or_empty
from volmill.llm.license_catalog import SPDX_TAG, known_licenses
from volmill.sources.scratch import materialize

MAX_BROADCAST_DIGESTS = 500_000
# Licences with at least this many canonical characters are also matched from every line that starts with their prefix.
MIN_RUN_CHARS = 150
PREFIX_CHARS = 24

# Words that indicate licence terms. They never match as part of a copyright holder's name, so stripping a copyright
# statement does not also strip a restriction.
TERM_WORDS = (
    "all|are|but|distributed|everyone|except|for|forbidden|is|may|must|no|non|not|only|permission|prohibited|released"
    r"|spdx|this|training|use|commercial\w*|noncommercial\w*|licen[cs]\w*|redistribution\w*|restrict\w*"
)
# One word of a name and its leading separator. A period ends the name, except after an initial or an abbreviation.
NAME_GAP = (
    r"(?:[^\p{L}\p{N}\n.]|\.(?=\S)|(?<=\b\p{L}|\bco|\bjr|\binc|\bltd|\bcorp)\.)*+"
)
NAME_WORD = rf"{NAME_GAP}(?!(?:{TERM_WORDS})\b)[\p{{L}}\p{{N}}]++"
# A copyright statement starts with a symbol, a year or a placeholder, or is a line that ends in a holder type or forms
# its own paragraph. Line-wrapped licence text matches none of these patterns.
COPYRIGHT_MARKER = (
    r"(?:\(c\) *+)?copyright[ :]*+(?=\(c\)|©|\d{4}|[<\[{])|©|\(c\) *+(?=\d{4})"
)
HOLDER_KINDS = (
    "authors|contributors|developers|foundation|project|team|gmbh|inc|llc|ltd"
)
COPYRIGHT_STATEMENT = (
    rf"(?:{COPYRIGHT_MARKER})(?:{NAME_WORD}){{0,24}}+"
    rf"|\n[^\p{{L}}\p{{N}}\n]*+copyright(?:{NAME_WORD}){{0,8}}?{NAME_GAP}(?:{HOLDER_KINDS})\.?(?=[ \t\r]*+\n)"
    rf"|(?:\A|\n[ \t\r]*+)\n *+copyright(?:{NAME_WORD}){{1,8}}+\.?(?=[ \t\r]*+\n[ \t\r]*+\n)"
)
LIST_NUMBER = r"\n[^\p{L}\p{N}\n]*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
TAGGED_EXPRESSION = rf"{SPDX_TAG.lower()}([^\n]*+)"
# Maps equivalent spellings to their canonical form. Stems also cover inflected forms.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}


def _strip_separators(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[^\p{L}\p{N}\n&]++", "")


def canonical_lines(lowered: Column) -> Column:
    """Return the canonical form of a lowercased text, preserving its newlines."""
    text = F.concat(F.lit("\n"), lowered)
    has_marker = (
        lowered.contains("copyright") | lowered.contains("©") | lowered.contains("(c)")
    )
    without_copyright = F.when(
        has_marker, F.regexp_replace(text, COPYRIGHT_STATEMENT, "\n")
    ).otherwise(text)
    stripped = _strip_separators(F.regexp_replace(without_copyright, LIST_NUMBER, "\n"))
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        SPELLING_VARIANTS.items(),
        stripped,
    )


def license_digests(catalog: DataFrame) -> DataFrame:
    """Return distinct ``digest``, ``license``, ``opening`` and ``n_chars`` rows, skipping unnamed or empty licences."""
    canonical_text = F.replace(
        let(F.lower(text_or_empty()), canonical_lines), F.lit("\n")
    ).alias("wording")
    valid_entries = catalog.select("license", canonical_text).where(
        "license IS NOT NULL AND wording <> ''"
    )
    prefix_and_length = [
        f"left(wording, {PREFIX_CHARS}) AS opening",
        "length(wording) AS n_chars",
    ]
    return valid_entries.selectExpr(
        "sha2(wording, 256) AS digest", "license", *prefix_and_length
    ).distinct()


def _lengths_by_prefix(known_digests: DataFrame) -> Column:
    """Build a map literal from each prefix of the catalog's long licence texts to their lengths."""
    rows = (
        known_digests.where(F.col("n_chars") >= MIN_RUN_CHARS)
        .groupBy("opening")
        .agg(F.collect_set("n_chars"))
        .collect()
    )
    return F.create_map([F.lit(value) for row in rows for value in row]).cast(
        "map<string, array<int>>"
    )


def _candidate_line_runs(lines: Column, run_lengths: Column) -> Column:
    """Return the runs of non-empty lines that start with a long licence's prefix, truncated to its length."""

    def take_chars(index: Column, n_chars: Column) -> Column:
        return F.left(F.array_join(F.slice(lines, index + 1, n_chars), ""), n_chars)

    def runs_from_line(line: Column, index: Column) -> Column:
        line_prefix = F.left(line, F.lit(PREFIX_CHARS))
        prefix_length = F.lit(PREFIX_CHARS)
        prefix = F.when(F.length(line_prefix) == prefix_length, line_prefix).otherwise(
            take_chars(index, prefix_length)
        )
        return F.transform(
            run_lengths[prefix], lambda n_chars: take_chars(index, n_chars)
        )

    return F.flatten(F.array_compact(F.transform(lines, runs_from_line)))


def _extract_spdx_tags(lowered: Column) -> Column:
    """Return a canonical tag for each licence in the text's SPDX expressions, e.g. both in ``MIT OR Apache-2.0``."""
    expressions = F.array_join(
        F.regexp_extract_all(lowered, F.lit(TAGGED_EXPRESSION)), " "
    )
    names = F.regexp_extract_all(expressions, F.lit(r"[\w.-]+"), 0)
    return F.transform(
        names, lambda name: _strip_separators(F.concat(F.lit(SPDX_TAG.lower()), name))
    )


def _candidate_digests(lowered: Column, run_lengths: Column) -> Column:
    """Return the digest of the full text, followed by those of its paragraphs, lines, line runs and SPDX tags."""

    def extract_passages(text: Column) -> Column:
        lines_and_runs = let(
            F.array_remove(F.split(text, "\n"), ""),
            lambda lines: F.concat(lines, _candidate_line_runs(lines, run_lengths)),
        )
        return F.array_distinct(
            F.concat(
                F.array(text),
                F.split(text, "\n\n"),
                lines_and_runs,
                _extract_spdx_tags(lowered),
            )
        )

    return F.transform(
        let(canonical_lines(lowered), extract_passages),
        lambda passage: F.sha2(F.replace(passage, F.lit("\n")), 256),
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document against a ``catalog`` of ``license`` and ``text``, by default the built-in one.

    Returns ``doc_id``, the ``canonical_sha256`` of the full text and the ``text_license`` that the full text matches,
    if any. The sorted ``licenses`` array also includes matches on paragraphs, lines, line runs and SPDX tags, so the
    document may impose additional terms on those. If several licences share a canonical text, all are listed and the
    first by name is the ``text_license``. Only digests are shuffled; scanning a text needs about ten times its size
    in memory.

    Null and empty texts match nothing. Rows with the same id (including null) and canonical text are deduplicated.
    """
    known_digests = materialize(
        license_digests(
            known_licenses(docs.sparkSession) if catalog is None else catalog
        )
    )
    run_lengths = _lengths_by_prefix(known_digests)
    license_lookup = known_digests.select("digest", "license")
    if known_digests.count() <= MAX_BROADCAST_DIGESTS:
        license_lookup = F.broadcast(license_lookup)
    digests = let(
        F.lower(text_or_empty()),
        lambda lowered: _candidate_digests(lowered, run_lengths),
    )
    return (
        docs.select("doc_id", digests.alias("digests"))
        .select("doc_id", F.col("digests")[0].alias("canonical_sha256"), "digests")
        .select(
            "doc_id", "canonical_sha256", F.explode_outer("digests").alias("digest")
        )
        .join(license_lookup, "digest", "left")
        .where("license IS NOT NULL OR digest = canonical_sha256")
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.min(F.when(F.expr("digest = canonical_sha256"), F.col("license"))).alias(
                "text_license"
            ),
            F.array_sort(F.collect_set("license")).alias("licenses"),
        )
    )
