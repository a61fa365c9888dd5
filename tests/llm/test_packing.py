"""Tokenization and sequence packing with deficit round-robin scheduling."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    random_text,
    collect_sorted,
    with_clashing_columns,
)
from volmill.llm.packing import (
    CYCLES_PER_WINDOW,
    DeficitRoundRobin,
    assemble_sequences,
    pack_sequences,
)
from volmill.llm.queries import default_vocabulary
from volmill.llm.tokens import Vocabulary, WordEncoder

ROWS = [
    (
        i,
        random_text(i, 10 + i * 7 % 90),
        ["web", "web", "web", "books", "books", None][i % 6],
    )
    for i in range(240)
]
DOCUMENT_SIZES = st.lists(st.integers(1, 40), min_size=1)
EDGE_CASE_STRINGS = [
    *"aZÉßΣİ's't1.,!? \n\t\x00\x1c\x85\xa0́ 中😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'S",
]


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def encoders(vocabulary):
    assert vocabulary.is_by_word
    return Tokenizer.from_str(vocabulary.definition), WordEncoder(
        vocabulary.definition, np.uint32
    )


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def assert_round_trip(pieces, rows, vocabulary, sequence_length):
    """Assert that the pieces contain each row's token IDs exactly once and fill the sequences without gaps."""
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert (
            0
            < piece.length
            == len(decode_token_ids(piece.ids))
            <= sequence_length - piece.offset
        )
        position += piece.length
    rebuilt = defaultdict(list)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(rebuilt[piece.doc_id, piece.copy])
        rebuilt[piece.doc_id, piece.copy] += decode_token_ids(piece.ids)
    assert all(
        piece.doc_tokens == len(rebuilt[piece.doc_id, piece.copy]) for piece in pieces
    )
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    expected = [
        (row[0], *encoding.ids, vocabulary.end_id)
        for row, encoding in zip(rows, encodings)
    ]
    assert Counter((doc_id, *ids) for (doc_id, _), ids in rebuilt.items()) == Counter(
        expected
    )


def tokens_per_sequence(pieces, source):
    source_pieces = [piece for piece in pieces if piece.source == source]
    return np.bincount(
        [piece.sequence_id for piece in source_pieces],
        [piece.length for piece in source_pieces],
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_word_encoder_matches_tokenizer(encoders, texts):
    tokenizer, word_encoder = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        decode_token_ids(data)
        for data in word_encoder.encode(pa.array(texts)).to_pylist()
    ] == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(1, 300), DOCUMENT_SIZES), min_size=1),
    st.integers(1, 5),
)
def test_schedule_matches_sequential_reference(sources, grain):
    docs = [
        (queue, sum(sizes[:i]), size)
        for queue, (_, sizes) in enumerate(sources)
        for i, size in enumerate(sizes)
    ]
    queued_tokens = [[] for _ in sources]
    for doc, (queue, _, size) in enumerate(docs):
        queued_tokens[queue] += [doc] * size
    stream = []
    deficits = np.arange(len(sources)) * 0.75 % grain
    quanta = np.array([sixteenths / 16 for sixteenths, _ in sources])
    grains = np.full(len(sources), grain)
    schedule = DeficitRoundRobin(
        np.array([*map(len, queued_tokens)]), quanta, grains, deficits.copy()
    )
    while any(queued_tokens):
        deficits += schedule.quanta
        for queue, tokens in enumerate(queued_tokens):
            while tokens and deficits[queue] >= grain:
                stream, tokens[:grain] = stream + tokens[:grain], []
                deficits[queue] -= grain

    actual = np.full(len(stream), -1)
    for doc, length, position in zip(*schedule.turns(*np.array(docs).T)):
        actual[position : position + length] = doc
    assert actual.tolist() == stream


def test_sequences_preserve_source_proportions_regardless_of_partitioning(
    spark, vocabulary
):
    packed = pack_sequences(documents(spark, ROWS), vocabulary, 256, grain=1)
    pieces = packed.collect()
    assert_round_trip(pieces, ROWS, vocabulary, 256)
    for source in ("web", "books", None):
        tokens = tokens_per_sequence(pieces, source)
        assert (
            abs(
                tokens[:-1] - 256 * tokens.sum() / sum(piece.length for piece in pieces)
            ).max()
            < 3
        )
    repacked = pack_sequences(
        documents(spark, ROWS).repartition(7), vocabulary, 256, grain=1
    )
    assert collect_sorted(repacked, "*") == collect_sorted(packed, "*")

    stream = [
        i
        for *_, ids in collect_sorted(packed, "sequence_id", "offset", "ids")
        for i in decode_token_ids(ids)
    ]
    sequences = collect_sorted(
        assemble_sequences(packed, 256, pad_id=7), "sequence_id", "ids"
    )
    assert [i for _, ids in sequences for i in decode_token_ids(ids)] == stream + [
        7
    ] * (-len(stream) % 256)


def test_weights_apply_until_a_queue_is_exhausted(spark, vocabulary):
    pieces = pack_sequences(
        documents(spark, ROWS), vocabulary, 256, {"web": 1, "books": 3}, grain=1
    ).collect()
    assert_round_trip(pieces, ROWS, vocabulary, 256)
    web = tokens_per_sequence(pieces, "web")
    books = tokens_per_sequence(pieces, "books")[:-1]
    assert abs(books / web[: len(books)] - 3).max() < 0.15


def test_scheduling_is_fair_across_a_thousand_sources(spark, vocabulary):
    rows = [(i, random_text(i, 20 + i % 7), f"site {i % 1000}") for i in range(3000)]
    grain = 8
    pieces = pack_sequences(documents(spark, rows), vocabulary, grain=grain).collect()
    assert_round_trip(pieces, rows, vocabulary, 2048)
    cumulative_tokens = np.zeros((1000, max(piece.sequence_id for piece in pieces) + 1))
    for piece in pieces:
        cumulative_tokens[int(piece.source[5:]), piece.sequence_id :] += piece.length
    fair_share = (
        np.outer(cumulative_tokens[:, -1], cumulative_tokens.sum(axis=0))
        / cumulative_tokens[:, -1].sum()
    )
    # A sequence can end mid-cycle, so allow one cycle of tolerance (about three tokens per source).
    assert (
        cumulative_tokens.shape[1] > CYCLES_PER_WINDOW
        and abs(cumulative_tokens - fair_share).max() <= grain + 3
    )


def test_nulls_duplicate_rows_and_long_texts(spark, vocabulary):
    rows = [
        (1, None),
        (2, "", None),
        (3, "Twice."),
        (3, "Twice."),
        (None, "no id"),
        (4, random_text(1, 100_000), "long"),
    ]
    pieces = pack_sequences(
        with_clashing_columns(documents(spark, rows)), vocabulary
    ).collect()
    assert_round_trip(pieces, rows, vocabulary, 2048)


def test_whitespace_sensitive_tokenizer_encodes_whole_texts(spark):
    byte_level = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=70_000
    )
    assert not byte_level.is_by_word
    assert_round_trip(
        pack_sequences(documents(spark, ROWS), byte_level, grain=64).collect(),
        ROWS,
        byte_level,
        2048,
    )


def test_empty_table(spark, vocabulary):
    assert pack_sequences(documents(spark, []), vocabulary).isEmpty()
