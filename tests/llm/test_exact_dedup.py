"""Tests for exact deduplication with separate handling of heavy hitters."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    random_text,
    collect_sorted,
    with_clashing_columns,
)
from volmill.llm.exact_dedup import (
    drop_exact_duplicates,
    heavy_hitters,
    mark_exact_duplicates,
)

SKEWED_ROWS = [
    (i, "hot" if i % 3 == 0 else "warm" if i % 10 == 1 else f"text {i // 2}")
    for i in range(3000)
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("counters", [4, 4096])
def test_marked_duplicates_match_brute_force_regardless_of_sketch_size(spark, counters):
    group_sizes = Counter(text for _, text in SKEWED_ROWS)
    max_id_by_text = {text: i for i, text in SKEWED_ROWS}
    expected = [
        (
            i,
            max_id_by_text[text],
            group_sizes[text],
            i == max_id_by_text[text],
            sha256(text),
        )
        for i, text in SKEWED_ROWS
    ]
    assert (
        collect_sorted(
            mark_exact_duplicates(documents(spark, SKEWED_ROWS), counters), "*"
        )
        == expected
    )


def test_heavy_hitters_returns_frequent_digests_with_exact_counts(spark):
    digests = documents(spark, SKEWED_ROWS).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256")
    )
    actual = collect_sorted(
        heavy_hitters(digests, counters=64), "heavy_size", "winner", "text_sha256"
    )
    assert actual == [(200, 2981, sha256("warm")), (1000, 2997, sha256("hot"))]


@pytest.mark.parametrize("min_copies", [2, 100])
def test_handles_nulls_duplicate_rows_and_long_texts(spark, min_copies):
    long_text = random_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (None, "A"),
        (4, long_text),
        (5, long_text + " "),
    ]
    result = mark_exact_duplicates(
        with_clashing_columns(documents(spark, rows)), min_copies=min_copies
    )
    assert collect_sorted(result, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (None, 3, 3, False),
        (None, None, 1, True),
    ]


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_clashing_columns(documents(spark, [*SKEWED_ROWS, SKEWED_ROWS[-3]]))
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    max_id_by_text = {text: i for i, text in SKEWED_ROWS}
    assert collect_sorted(deduped, "doc_id", "text_sha256") == [
        (i, "mine") for i in sorted(max_id_by_text.values())
    ]


def test_empty_table(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
