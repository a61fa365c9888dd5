"""The predefined text queries, run against the input tables."""

import base64
import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm.brute_force import (
    collocations,
    cosine_components,
    sample_doc_epochs,
    feistel_position,
    find_licenses,
    remove_duplicate_spans,
)
from tests.llm.corpora import collect_sorted
from tests.support import assert_same_rows
from volmill.llm import queries
from volmill.llm.license_catalog import known_licenses
from volmill.llm.mixing import source_weights
from volmill.sources.datasets import table_path
from volmill.sources.scratch import ScratchSpace


@pytest.fixture(scope="module")
def texts(data_dir):
    return (
        pd.read_parquet(table_path(data_dir, "documents"))
        .set_index("doc_id")
        .text.sort_index()
    )


@pytest.fixture
def built_in_only(monkeypatch, capsys):
    """Return a check that a query plan runs no Python on the executors, and apply it to every scratch table."""
    original_table = ScratchSpace.table

    def assert_native_plan(df):
        df.explain()
        assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
        return df

    monkeypatch.setattr(
        ScratchSpace,
        "table",
        lambda scratch, df: original_table(scratch, assert_native_plan(df)),
    )
    return assert_native_plan


def stated(data_dir, query_name):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        return connection.sql(queries.sql_statement(query_name)).to_arrow_table()


def test_exact_copies(spark, data_dir, built_in_only):
    assert_same_rows(
        built_in_only(queries.exact_copies(spark, data_dir)),
        stated(data_dir, "exact_copies"),
    )


def test_near_copies(spark, data_dir):
    assert_same_rows(
        queries.near_copies(spark, data_dir), stated(data_dir, "near_copies")
    )


def test_deduplicated_lines(spark, data_dir, texts, built_in_only):
    lines = (
        texts.str.split("\n").explode().str.strip(" \t\r").rename("line").reset_index()
    )
    lines = lines.assign(
        line_no=lines.groupby("doc_id").cumcount(), place=lines.index
    ).query("line != ''")
    # A single edit leaves either the first or the last nine characters unchanged, so use them as join keys.
    expected = duckdb.sql(
        """WITH ends AS (SELECT *, unnest([line[:9], line[-9:]]) AS kept FROM lines)
        SELECT DISTINCT a.doc_id, a.line_no FROM ends a JOIN ends b USING (kept)
        WHERE b.place < a.place AND CASE WHEN a.line = b.line THEN true
            WHEN least(length(a.line), length(b.line)) >= 20 AND abs(length(a.line) - length(b.line)) <= 1
            THEN levenshtein(strip_accents(a.line), strip_accents(b.line)) <= 1 END ORDER BY ALL"""
    ).fetchall()
    actual = collect_sorted(
        built_in_only(queries.deduplicated_lines(spark, data_dir)),
        "doc_id",
        "removed_lines",
    )
    assert [row[0] for row in actual] == list(texts.index)
    assert [
        (doc_id, line_no) for doc_id, removed in actual for line_no in removed
    ] == expected


def test_source_mixture(spark, data_dir, built_in_only):
    docs = queries.read_table(spark, data_dir)
    plan = source_weights(docs, queries.MIXTURE).toPandas().set_index("source")
    input_kl, mixed_kl = (
        np.log(len(plan)) + shares @ np.log(shares)
        for shares in (plan.share, plan.weight)
    )
    assert plan.exponent.max() < 0.6 and mixed_kl == pytest.approx(
        input_kl / 4, rel=1e-3
    )
    expected = sample_doc_epochs(
        collect_sorted(docs, "doc_id", "text", "source"), plan.quota.to_dict()
    )
    assert (
        collect_sorted(
            built_in_only(queries.source_mixture(spark, data_dir)), "doc_id", "epoch"
        )
        == expected
    )


def test_shard_layout(spark, data_dir, texts, built_in_only):
    layout = built_in_only(queries.shard_layout(spark, data_dir))
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, data in texts.str.encode("utf-8").items()
    ]
    assert collect_sorted(layout, "doc_id", "size", "text_crc32") == expected
    assert collect_sorted(layout, "slot", "shard") == [
        divmod(position, 8) for position in range(len(texts))
    ]
    assignments = [
        (doc_id, *divmod(feistel_position(n, len(texts)), 8))
        for n, doc_id in enumerate(texts.index)
    ]
    assert collect_sorted(layout, "doc_id", "slot", "shard") == assignments


def test_quality_scores_generalize_to_held_out_documents(spark, data_dir, texts):
    scores = queries.quality_scores(spark, data_dir).toPandas().sort_values("doc_id")
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in texts.index
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(table_path(data_dir, "labels"))
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.94
    assert not set(holdout.doc_id) & set(
        queries.training_labels(spark, data_dir).toPandas().doc_id
    )


def test_document_licenses(spark, data_dir, texts):
    actual = dict(
        collect_sorted(queries.document_licenses(spark, data_dir), "doc_id", "licenses")
    )
    has_notice = [
        "Released under the MIT License." in text.split("\n") for text in texts
    ]
    assert (
        any(has_notice)
        and ["MIT" in actual[doc_id] for doc_id in texts.index] == has_notice
    )
    assert list(actual.values()) == list(
        find_licenses(texts, known_licenses(spark).collect())
    )


def test_repeated_passages(spark, data_dir, texts):
    assert collect_sorted(queries.repeated_passages(spark, data_dir), "*") == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in remove_duplicate_spans(texts.items(), 50)
    ]


def test_packed_pieces(spark, data_dir, texts):
    encodings = Tokenizer.from_str(
        queries.default_vocabulary().definition
    ).encode_batch(list(texts), False, False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts.index, encodings)
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in (
        queries.packed_pieces(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (piece.start, piece.offset) == (
            doc_lengths[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert set(list(sequence_lengths.values())[:-1]) == {2048}


def test_embedding_near_copies(spark, data_dir):
    rows = collect_sorted(
        queries.read_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        "label",
    )
    actual = collect_sorted(
        queries.embedding_near_copies(spark, data_dir),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert actual == cosine_components(rows, 0.98)


def test_phrase_collocations(spark, data_dir):
    expected = collocations(
        collect_sorted(queries.read_table(spark, data_dir), "lang", "text")
    )
    assert (
        expected
        and collect_sorted(queries.phrase_collocations(spark, data_dir), "*")
        == expected
    )


def test_page_archive(spark, data_dir):
    expected, first_ids = [], {}
    for page_id, url, html in collect_sorted(
        queries.read_table(spark, data_dir, "pages"), "page_id", "url", "html"
    ):
        payload = html.encode()
        first_id = first_ids.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
                url,
            )
        )
    assert collect_sorted(queries.page_archive(spark, data_dir), "*") == expected
