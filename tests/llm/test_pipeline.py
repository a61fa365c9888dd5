"""Per-stage and end-to-end tests for the corpus pipeline. Low-quality texts are deliberately corrupted."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    random_text,
    collect_sorted,
    table,
    with_clashing_columns,
    words,
)

NAV_MENU_LINE = "home | about | contact | terms of use"


def corpus(spark, rows):
    full_rows = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in rows
    ]
    return table(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write the documents and labels tables and return their directory.

    The corpus has prose from a large and a small source, low-quality texts (IDs 100-139),
    an exact duplicate (200) and a near duplicate (201).
    """
    rows = [
        (i, f"{NAV_MENU_LINE}\n{random_text(i, 100)}", "web" if i < 50 else "books")
        for i in range(60)
    ]
    rows += [(i, "#$ ".join(words(i, 100)), "web") for i in range(100, 140)]
    rows += [
        (200, rows[55][1], "books"),
        (201, f"{random_text(56, 100)} and more", "books"),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    corpus(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    labels = table(
        spark, [(i, int(i < 100)) for i in range(140)], "doc_id long, quality int"
    )
    labels.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tables):
    pieces = corpus_pipeline.run(spark, tables)
    doc_counts = Counter(
        doc_id for (doc_id,) in collect_sorted(pieces.where("start = 0"), "doc_id")
    )
    assert max(doc_counts) == 59
    assert {doc_counts[i] for i in range(50, 60)} == {2} and sum(
        doc_counts[i] for i in range(50)
    ) == 40
    lengths = [
        n for _, n in collect_sorted(pieces.groupBy("sequence_id").sum("length"), "*")
    ]
    assert set(lengths[:-1]) == {2048}


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_classifier", [3, 3, 4, 5, 6, None]),
        ("line_dedup", [1, 2, 3, 3, 5, 6, None]),
        ("jaccard_join", [1, 2, 3, 5, 6, None]),
        ("source_mixing", [3, 3, 4, 5, 6, None]),
        ("packing", [1, 2, 3, 3, 4, 5, 6, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_table(spark, tables, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    text = random_text(3, 100)
    texts = [
        None,
        "",
        text,
        text,
        text,
        random_text(5, 20_000),
        f"{text}\n{random_text(6, 100)}",
        random_text(7, 100),
    ]
    docs = with_clashing_columns(
        corpus(spark, zip([1, 2, 3, 3, 4, 5, 6, None], texts, [None] * 8))
    )
    result = stage(spark, docs, tables)
    assert collect_sorted(
        result.where("start = 0") if name == "packing" else result, "doc_id"
    ) == [(i,) for i in kept]
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert result.where(
            "NOT n_chars <=> length(text) OR score <> 'mine' OR epoch <> 'mine'"
        ).isEmpty()
    assert stage(spark, corpus(spark, []), tables).isEmpty()
