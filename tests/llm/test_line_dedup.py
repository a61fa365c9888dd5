"""Line deduplication using a deletion-neighbourhood join."""

import random

import duckdb
import pytest

from tests.llm.corpora import (
    documents,
    random_text,
    collect_sorted,
    with_clashing_columns,
)
from volmill.llm.line_dedup import dedup_lines

ALPHABET = "abé😀"


def apply_random_edit(line, rng):
    position = rng.choice(
        [0, len(line) - 1, len(line), 63, 64, rng.randrange(len(line))]
    )
    return (
        line[:position]
        + rng.choice(["", *ALPHABET])
        + line[position + rng.randint(0, 1) :]
    )


def brute_force_duplicates(lines, max_edits, min_fuzzy_chars):
    """Return the indices of the lines to remove, based on all pairwise edit distances."""
    ascii_lines = [line.translate(str.maketrans(ALPHABET, "abcd")) for line in lines]
    result = duckdb.execute(
        """WITH lines AS (SELECT unnest($1) AS line, generate_subscripts($1, 1) - 1 AS n)
        SELECT DISTINCT a.n FROM lines a JOIN lines b ON b.n < a.n
        WHERE a.line = b.line OR least(length(a.line), length(b.line)) >= $3 AND levenshtein(a.line, b.line) <= $2""",
        [ascii_lines, max_edits, min_fuzzy_chars],
    )
    return {n for (n,) in result.fetchall()}


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force(spark, max_edits):
    rng, lines = random.Random(max_edits), []
    for length in [5, 6, 7, 8, 9, 20, 63, 64, 65, 128] * 2:
        base = "".join(rng.choices(ALPHABET, k=length))
        for _ in range(12):
            line = base
            for _ in range(rng.randint(0, 4)):
                line = apply_random_edit(line, rng)
            lines.append(line)
    rng.shuffle(lines)
    duplicates = brute_force_duplicates(lines, max_edits, 6)
    docs = documents(
        spark, [(i, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)]
    )
    removed_by_doc = {
        i: [n for n in range(4) if i + n in duplicates] for i in range(0, len(lines), 4)
    }
    assert collect_sorted(
        dedup_lines(docs, max_edits, 6), "doc_id", "text", "removed_lines"
    ) == [
        (i, "\n".join(lines[i + n] for n in range(4) if n not in removed), removed)
        for i, removed in removed_by_doc.items()
    ]


def test_shared_deletion_variant_does_not_imply_duplicate(spark):
    # The first two lines share a deletion variant but are two edits apart. The third is one edit from the second only.
    lines = [
        "x the same long middle part",
        " the same long middle party",
        " the same long middle partz",
    ]
    docs = documents(spark, [(i, f"[{line}]") for i, line in enumerate(lines)])
    assert collect_sorted(dedup_lines(docs), "doc_id", "removed_lines") == [
        (0, []),
        (1, []),
        (2, [0]),
    ]


def test_nulls_blank_lines_duplicate_rows_and_long_lines(spark):
    long_line = random_text(1, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "menu\n\n \nbody\n\tmenu \r\n\nend"),
        (4, "body\nnew"),
        (4, "body\nnew"),
        (5, "end"),
        (6, long_line),
        (7, f"{long_line[:99_999]}#{long_line[100_000:]}\ntail"),
        (None, "tail\nlast"),
    ]
    cleaned = dedup_lines(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted(cleaned, "doc_id", "text", "removed_lines", "line") == [
        (1, None, [], "mine"),
        (2, "", [], "mine"),
        (3, "menu\n\n \nbody\n\nend", [4], "mine"),
        (4, "new", [0], "mine"),
        (4, "new", [0], "mine"),
        (5, "", [0], "mine"),
        (6, long_line, [], "mine"),
        (7, "tail", [0], "mine"),
        (None, "last", [0], "mine"),
    ]


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
