"""Tests for phrase counts and collocations against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import collocations, phrase_counts
from tests.llm.corpora import collect_sorted, table, with_clashing_columns
from volmill.llm.collocations import frequent_phrases, mine_collocations, score_phrases
from volmill.llm.ngrams import NGrams, split_into_chunks
from volmill.llm.relay import PACKED_BATCH_SCHEMA, PackedShuffle

SCHEMA = "lang string, text string"
TOKENS = [
    "a",
    "b",
    "C",
    "c",
    "É",
    "é",
    "new york",
    "New\tYork  city",
    "x y",
    "a-b",
    ",",
    ".\n",
    "\x0b",
    "?",
]


def random_token_text(seed, n_tokens):
    return " ".join(random.Random(seed).choices(TOKENS, k=n_tokens))


def expected_frequent_phrases(rows, min_count):
    counts = phrase_counts(rows).items()
    return sorted(
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts
        if n >= min_count
    )


def make_ngrams(chunks):
    texts, n_own = zip(*chunks)
    lang_columns = {"lang": [b"en"] * len(chunks), "lang_key": [1] * len(chunks)}
    return NGrams(pa.table({"text": texts, "n_own": n_own, **lang_columns}))


@settings(deadline=None)
@given(
    st.text("aAé \t,\n", min_size=1, max_size=60), st.integers(1, 12), st.integers(0, 4)
)
def test_chunking_counts_each_ngram_exactly_once(text, n_bytes, n):
    ngrams = make_ngrams(list(split_into_chunks(text.encode(), n_bytes, 4)))
    starts = ngrams.starts(n)
    ngram_rows = ngrams.spell(starts, n, ngrams.fingerprints(starts, n)).to_pylist()
    actual = sorted((row["spelling"].decode(), row["count"]) for row in ngram_rows)
    assert actual == sorted(
        (f"{row[1]}\nen", row[3])
        for row in expected_frequent_phrases([("en", text)], 1)
        if row[2] == n
    )


def test_collocations_match_brute_force_on_edge_cases(spark):
    rows = [
        (lang, random_token_text(seed, 400))
        for seed, lang in enumerate(["en", "de", None, "und", "", "a\nb"] * 4)
    ]
    rows += [
        ("en", None),
        ("en", ""),
        (None, None),
        ("rare", "one two"),
        ("en", " ,,\t"),
    ]
    # Duplicate rows whose phrases tie on both score and count.
    rows += [("tie", "p q. é z. z é. k l m n")] * 30
    result = mine_collocations(
        with_clashing_columns(table(spark, rows, SCHEMA)), top=25, min_count=5
    )
    assert collect_sorted(result, "*") == collocations(rows, top=25, min_count=5)


def test_counts_are_independent_of_block_size_chunking_and_shuffle_rounds(spark):
    rows = [
        ("en", random_token_text(seed, size))
        for seed, size in enumerate([5, 50, 500, 20_000])
    ] + [("en", "w" * 9000)] * 3
    result = frequent_phrases(
        table(spark, rows, SCHEMA), min_count=3, block_bytes=2000, fan_out=4
    )
    assert collect_sorted(result, "*") == expected_frequent_phrases(rows, 3)


def test_text_larger_than_block_is_fully_counted_with_high_min_count(spark):
    result = frequent_phrases(
        table(spark, [("en", "Ab cd " * 1_000_000 + "ef " * 300)], SCHEMA),
        1000,
        max_words=2,
    )
    expected = {
        "": 2_000_300,
        "ab": 10**6,
        "cd": 10**6,
        "ab cd": 10**6,
        "cd ab": 10**6 - 1,
    }
    assert dict(collect_sorted(result, "phrase", "count")) == expected


def test_fingerprint_collisions_do_not_affect_counts(spark, monkeypatch):
    rows = [
        (lang, random_token_text(seed, 300)) for seed, lang in enumerate(["en", "de"])
    ]
    monkeypatch.setattr(
        NGrams, "fingerprints", lambda self, starts, n: np.zeros(len(starts), np.uint64)
    )
    assert collect_sorted(
        frequent_phrases(table(spark, rows, SCHEMA), min_count=4), "*"
    ) == expected_frequent_phrases(rows, 4)


def test_scoring_avoids_int64_overflow_and_uses_first_lowest_scoring_split(spark):
    a = 3 * 10**18 + 1
    counts = {
        "": 9 * 10**18,
        "x": 2 * a + 1,
        "y": 2 * a,
        "z": 2 * a + 2,
        "x y": 2 * a,
        "y z": 2 * a,
        "x y z": a,
    }
    rows = [("en", phrase, len(phrase.split()), n) for phrase, n in counts.items()]
    scored = score_phrases(
        table(spark, rows, "lang string, phrase string, n_words int, count long")
    )
    assert collect_sorted(scored.where("phrase = 'x y z'"), "l", "r", "score") == [
        (2 * a + 1, 2 * a, 499_999)
    ]


def test_packed_shuffle_reaches_all_destinations_with_bounded_batches_per_sender(spark):
    shuffle = PackedShuffle(
        pa.schema({"address": pa.uint32(), "sender": pa.int64()}),
        n_addresses=100,
        fan_out=5,
    )
    batches = [
        shuffle.send(
            pa.table({"address": range(100), "sender": [sender] * 100}), sender
        )
        for sender in range(100)
    ]
    assert max(map(len, batches)) <= 5
    shuffled = shuffle.deliver(
        spark.createDataFrame(pa.concat_tables(batches), PACKED_BATCH_SCHEMA)
    ).toArrow()
    assert shuffled.num_rows <= 5 * 100
    for destination in (0, 57, 99):
        received = shuffle.open(
            shuffled.filter(pa.compute.field("station") == destination)
        )
        assert sorted(zip(*received.to_pydict().values())) == [
            (destination, sender) for sender in range(100)
        ]


@pytest.mark.parametrize("rows", [[], [("en", None), ("en", ". ,")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(table(spark, rows, SCHEMA)).isEmpty()
