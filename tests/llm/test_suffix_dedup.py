"""Repeated-passage deduplication and its underlying suffix array index."""

import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import documents, sort_rows, random_text, with_clashing_columns
from volmill.llm import suffix_dedup
from volmill.llm.bwt import lcp_array, suffix_array
from volmill.llm.suffix_dedup import remove_repeated_passages


def cut(docs, **options):
    rows = remove_repeated_passages(docs, **options).collect()
    return sort_rows(
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in rows
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30), min_size=1
    ),
    st.integers(1, 12),
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(fragments, limit):
    text = np.array(
        [byte for fragment in fragments for byte in [*fragment, 0]], np.uint8
    )
    suffixes = [
        fragment[i:] for fragment in fragments for i in range(len(fragment) + 1)
    ]
    suffix_lengths = np.array([len(suffix) for suffix in suffixes])
    suffix_order = suffix_array(text, suffix_lengths)
    assert suffix_order.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )

    bwt = np.where(suffix_lengths > 0, text.astype(np.uint16) + 1, 0)[suffix_order - 1]
    expected = [
        len(os.path.commonprefix([suffixes[a], suffixes[b]]))
        for a, b in zip(suffix_order, suffix_order[1:])
    ]
    assert lcp_array(bwt, limit).tolist() == [0, *np.minimum(expected, limit)]


@pytest.mark.parametrize("min_bytes, hot_docs", [(50, 20_000), (50, 3), (7, 5)])
def test_matches_brute_force(spark, min_bytes, hot_docs):
    rng = random.Random(min_bytes)
    base_texts = [random_text(seed, 60) for seed in range(6)] + ["ab" * 200, "\0" * 300]
    rows = []
    for doc_id in rng.sample(range(-50, 500), 150):
        parts = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(200)
            parts += [
                rng.choice(base_texts)[start : start + rng.randint(30, 120)],
                random_text(rng.random(), rng.randint(0, 9)),
            ]
        rows.append((doc_id, "".join(parts)))
    assert cut(
        documents(spark, rows), min_bytes=min_bytes, hot_docs=hot_docs
    ) == remove_duplicate_spans(rows, min_bytes)


def test_block_size_and_fan_out_do_not_affect_result(spark):
    rng = random.Random(3)
    base_text = random_text(0, 400)
    passages = [
        base_text[start : start + rng.randint(40, 300)]
        for start in rng.choices(range(2000), k=120)
    ]
    rows = [
        (doc_id, "|".join(rng.sample(passages, 4)))
        for doc_id in [*range(30), 5, 5, None]
    ]
    rows += [(doc_id, "ab" * 5000) for doc_id in (40, 41)]
    assert cut(
        documents(spark, rows), block_bytes=2048, fan_out=4
    ) == remove_duplicate_spans(rows, 50)


def test_non_hot_duplicates_are_detected_only_by_the_index(spark, monkeypatch):
    def stub_earliest_holders(data, lengths, holders, window):
        return np.repeat(holders, lengths - window + 1)

    monkeypatch.setattr(suffix_dedup, "earliest_holders", stub_earliest_holders)
    assert not any(
        spans
        for _, _, spans, _ in cut(
            documents(spark, [(i, random_text(1, 100)) for i in range(40)])
        )
    )


def test_match_requires_min_bytes_within_one_earlier_document(spark):
    digits = "".join(f"{i:03}" for i in range(100))
    rows = enumerate(
        [
            digits[:60],
            digits[60:120] * 2,
            f"<{digits[:49]}>",
            f"[{digits[:50]}]",
            digits[30:90],
        ]
    )
    assert [row[2] for row in cut(documents(spark, rows))] == [
        [],
        [],
        [],
        [(1, 51)],
        [],
    ]


def test_nulls_duplicate_rows_and_long_texts(spark):
    long_text = random_text(1, 60_000)
    text = random_text(2, 30)
    edited_text = f"{long_text[:200_000]}|{long_text[200_000:]}"
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, text),
        (4, long_text),
        (5, edited_text),
    ]
    actual = cut(with_clashing_columns(documents(spark, rows)))
    assert actual == remove_duplicate_spans(rows, 50)
    kept_bytes = {
        doc_id: [row[3] for row in group]
        for doc_id, group in groupby(actual, lambda row: row[0])
    }
    assert (kept_bytes[3], kept_bytes[5], kept_bytes[None]) == (
        [text.encode()] * 2,
        [b"|"],
        [b""],
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
