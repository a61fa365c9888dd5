"""Source mixing using temperature sampling."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    random_text,
    collect_sorted,
    with_clashing_columns,
)
from volmill.llm.mixing import MixTarget, mix_sources, source_weights

SOURCES = ["web"] * 800 + ["books"] * 160 + [None] * 40
ROWS = [(i, random_text(i, 5 + i % 11), source) for i, source in enumerate(SOURCES)]


def collect_source_weights(spark, target):
    return {
        row.source: row
        for row in source_weights(documents(spark, ROWS), target).collect()
    }


def relative_entropy(sources):
    weights = np.array([row.weight for row in sources.values()])
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


def test_exponent_meets_the_entropy_target(spark):
    sources = collect_source_weights(spark, MixTarget(entropy=0.8, max_epochs=10))
    assert 0.8 <= relative_entropy(sources) < 0.8 + 1e-5
    raw_weights = np.array(
        [row.source_tokens**row.exponent for row in sources.values()]
    )
    np.testing.assert_allclose(
        [row.weight for row in sources.values()], raw_weights / raw_weights.sum()
    )


def test_max_epochs_takes_precedence_over_entropy_target(spark):
    sources = collect_source_weights(spark, MixTarget(entropy=1.0, max_epochs=2))
    assert relative_entropy(sources) < 0.9
    assert 1.99 < sources[None].epochs <= 2


def test_mixture_above_entropy_target_is_unchanged(spark):
    mixed = mix_sources(documents(spark, ROWS), MixTarget(entropy=0.3))
    assert collect_sorted(mixed, "doc_id", "epoch") == [
        (i, 0) for i in range(len(ROWS))
    ]


def test_budget_is_capped_by_max_epochs(spark):
    assert [
        row.epochs
        for row in collect_source_weights(
            spark, MixTarget(max_epochs=3, budget=10**9)
        ).values()
    ] == [3, 3, 3]


def test_sampling_fills_each_quota_evenly_and_deterministically(spark):
    target = MixTarget(entropy=0.9, max_epochs=4, budget=8000)
    docs = documents(spark, ROWS)
    columns = ["progress", "source", "doc_id", "epoch", "text"]
    samples = collect_sorted(mix_sources(docs, target, block_tokens=100), *columns)
    for source, plan in collect_source_weights(spark, target).items():
        source_samples = [row for row in samples if row[1] == source]
        cumulative_tokens = np.cumsum(
            [0] + [len(row[4].split()) for row in source_samples]
        )
        assert abs(cumulative_tokens[-1] - plan.quota) <= 15 / 2
        np.testing.assert_allclose(
            [row[0] for row in source_samples], cumulative_tokens[:-1] / plan.quota
        )
        counts, full_epochs = Counter(row[2] for row in source_samples), int(
            plan.epochs
        )
        assert {counts[i] for i, _, doc_source in ROWS if doc_source == source} <= {
            full_epochs,
            full_epochs + 1,
        }
    first_epoch, second_epoch = (
        [row[2] for row in samples if row[1] is None and row[3] == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert (
        collect_sorted(
            mix_sources(docs.repartition(5), target, block_tokens=100), *columns
        )
        == samples
    )


def test_accepts_custom_token_count_column(spark):
    docs = documents(spark, [(1, "a", "x"), (2, "b", "y"), (3, "c", "y")])
    token_count = F.when(F.col("doc_id") < 3, F.col("doc_id") * 100)
    assert collect_sorted(
        source_weights(docs, tokens=token_count), "source", "source_tokens"
    ) == [("x", 100), ("y", 200)]


def test_nulls_duplicate_rows_and_long_texts(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (3, "a b"),
        (3, "a b"),
        (None, "c", None),
        (4, random_text(1, 200_000)),
    ]
    mixed = mix_sources(
        with_clashing_columns(documents(spark, rows)), MixTarget(entropy=0)
    )
    assert collect_sorted(mixed, "doc_id", "epoch", "weight") == [
        (i, 0, "mine") for i in (3, 3, 4, None)
    ]


def test_empty_table(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
