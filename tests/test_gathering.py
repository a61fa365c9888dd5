"""Tests for repartitioning large inputs by curve. Thresholds are lowered so small synthetic inputs take that path."""

import re
from datetime import date
from unittest import mock

import pytest

from tests.builders import (
    make_call_put_pair,
    with_ingest_seq,
    make_quote,
    make_quotes_df,
    make_tickers_df,
    write_parquet,
)
from tests.support import assert_same_rows, run_reference_sql, values
from volmill import schemas
from volmill.models import anomalies, imputation
from volmill.operators import gathering, pulls, table_checks
from volmill.queries import all_queries
from volmill.session import temporary_setting
from volmill.sources import tables
from volmill.sources.datasets import table_path
from volmill.streaming import quotes as streams

QUERIES = all_queries()


@pytest.fixture
def as_large(monkeypatch):
    """Return a function that lowers the large-input threshold to 2 KB for the rest of the test."""
    return lambda: monkeypatch.setattr(gathering, "TASK_BYTES", 2000)


@pytest.fixture
def chains_dir(tmp_path):
    """Create a data directory with 1,200 quotes across 120 curves."""
    curves = [
        {"stocks_id": stocks_id, "c_date": date(2024, 1, day)}
        for stocks_id in range(40)
        for day in (2, 3, 4)
    ]
    strikes = [
        {"price_strike": 100.0 + step, "iv": 0.25 + step / 64} for step in range(5)
    ]
    quotes = [
        row
        for curve in curves
        for strike in strikes
        for row in make_call_put_pair(**curve, **strike)
    ]
    write_parquet(
        tmp_path / "option_quotes.parquet",
        with_ingest_seq(quotes),
        schemas.DELIVERED_QUOTES,
    )
    return str(tmp_path)


def get_shuffles(df):
    """Return the key columns and partition count of each hash shuffle in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    matches = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", plan)
    return [(tuple(re.findall(r"(\w+)#", keys)), int(count)) for keys, count in matches]


def test_marking_shuffles_legs_only_by_curve_key(spark, chains_dir, as_large):
    expected = QUERIES["mark_options_to_curve"](spark, chains_dir).toArrow()
    as_large()
    marks = QUERIES["mark_options_to_curve"](spark, chains_dir)
    assert [keys for keys, _ in get_shuffles(marks)] == [schemas.CURVE_KEY]
    assert expected.num_rows == 1200
    assert_same_rows(marks, expected)


def test_skewed_curve_is_not_repartitioned_before_deduplication(
    spark, tmp_path, as_large, monkeypatch
):
    write_parquet(
        tmp_path / "option_quotes.parquet",
        with_ingest_seq([make_quote()] * 101),
        schemas.DELIVERED_QUOTES,
    )
    quotes = spark.read.parquet(table_path(str(tmp_path), "option_quotes"))
    as_large()
    assert gathering.gather_curves(quotes) is not quotes
    monkeypatch.setattr(gathering, "TASK_ROWS", 100)
    assert gathering.gather_curves(quotes) is quotes


def test_repartitioned_headers_match_reference_sql(spark, odd_dir, as_large):
    as_large()
    assert_same_rows(
        QUERIES["curve_headers"](spark, odd_dir),
        run_reference_sql(odd_dir, "curve_headers"),
    )


def test_range_counting_applies_only_to_strikes_with_conflicting_duplicates(
    spark, tmp_path, as_large
):
    identical = make_call_put_pair(dte=800) * 3
    conflicting = make_call_put_pair(stocks_id=2) + make_call_put_pair(
        stocks_id=2, iv=9.0
    )
    write_parquet(
        tmp_path / "quotes.parquet",
        with_ingest_seq(identical + conflicting),
        schemas.DELIVERED_QUOTES,
    )
    as_large()
    with mock.patch.object(
        table_checks, "_joint_passes", wraps=table_checks._joint_passes
    ) as joint_passes_spy:
        violations = table_checks.count_candidate_pair_violations(
            spark.read.parquet(str(tmp_path / "quotes.parquet"))
        ).collect()
    assert {row.stocks_id for row in joint_passes_spy.call_args.args[0].collect()} == {
        2
    }
    assert {row.n_rows for row in violations} == {13}
    assert {row.rule: row.n_breaches for row in violations} == dict(
        key=11, vega=0, ivol_mid=1, moneyness=0, dte=9
    )


def test_pull_deduplicates_within_curve_partitions(spark, chains_dir, as_large):
    quotes = spark.read.parquet(table_path(chains_dir, "option_quotes"))
    spec = pulls.Pull(date(2024, 1, 1), date(2024, 12, 31), dte=(0, 520))
    as_large()
    deduplicated = pulls.extract_deduplicated_quotes(
        quotes.union(quotes), make_tickers_df(spark, "AAA"), spec
    )
    assert [keys for keys, _ in get_shuffles(deduplicated)] == [schemas.CURVE_KEY]
    assert_same_rows(deduplicated, quotes)


def test_batch_is_deduplicated_only_against_matching_stored_curves(
    spark, warehouse, as_large
):
    def make_batch(*ids):
        return make_quotes_df(
            spark, [make_quote(stocks_id=stocks_id) for stocks_id in ids]
        )

    def first_unseen_spy(df, seen, *key_and_order):
        compared_ids.append(values(seen, "stocks_id"))
        return first_unseen(df, seen, *key_and_order)

    compared_ids = []
    first_unseen = streams.first_unseen
    job = streams.FirstCopies(warehouse)
    as_large()
    job.store(make_batch(None, 1, 2, 3), 0)
    with mock.patch.object(streams, "first_unseen", first_unseen_spy):
        job.store(make_batch(None, 1, 4), 1)
    assert compared_ids == [[None, 1]]
    assert values(job.result(), "stocks_id") == [None, 1, 2, 3, 4]


@pytest.fixture
def assert_sized_by_rows(spark, chains_dir, odd_dir, as_large, monkeypatch):
    """Check that a query shuffles once, with a partition per ``TASK_ROWS`` quotes and unchanged edge-case results."""

    def check(name):
        expected = QUERIES[name](spark, odd_dir).toArrow()
        as_large()
        assert_same_rows(QUERIES[name](spark, odd_dir), expected)
        monkeypatch.setattr(gathering, "TASK_ROWS", 50)
        assert get_shuffles(QUERIES[name](spark, chains_dir)) == [
            (schemas.CURVE_KEY, 24)
        ]

    return check


def test_leg_partition_count_scales_with_rows(assert_sized_by_rows):
    assert_sized_by_rows("option_legs")


def test_deduplication_partition_count_scales_with_rows(assert_sized_by_rows):
    assert_sized_by_rows("dedup_quotes")


def test_iv_solver_partition_count_scales_with_rows(assert_sized_by_rows):
    assert_sized_by_rows("solve_implied_vol")


def test_training_example_partition_count_scales_with_rows(
    spark, chains_dir, as_large, monkeypatch
):
    as_large()
    monkeypatch.setattr(gathering, "TASK_ROWS", 50)
    assert get_shuffles(
        imputation._build_examples(QUERIES["dedup_quotes"](spark, chains_dir))
    ) == [(schemas.CURVE_KEY, 24)]


def test_delta_skew_partition_count_scales_with_rows(assert_sized_by_rows):
    assert_sized_by_rows("delta_skew")


def test_legs_for_anomaly_scoring_stay_partitioned_by_curve(
    spark, chains_dir, as_large
):
    as_large()
    legs = anomalies._paired_legs(
        spark.read.parquet(table_path(chains_dir, "option_quotes"))
    )
    assert [keys for keys, _ in get_shuffles(legs)] == [schemas.CURVE_KEY]


@pytest.fixture
def crowded_dir(tmp_path):
    """Create a data directory with 1,200 quotes across 120 curves, plus two hot keys, one with a null underlying."""
    strikes = [
        {"price_strike": 100.0 + step, "iv": 0.25 + step / 64} for step in range(5)
    ]
    quotes = [
        row
        for stocks_id in range(120)
        for strike in strikes
        for row in make_call_put_pair(stocks_id=stocks_id, **strike)
    ]
    duplicates = [
        row
        for hot_key in (500, None)
        for n in range(30)
        for row in make_call_put_pair(stocks_id=hot_key, iv=1 + n / 64)
    ]
    write_parquet(
        tmp_path / "option_quotes.parquet",
        with_ingest_seq(quotes + duplicates),
        schemas.DELIVERED_QUOTES,
    )
    return str(tmp_path)


@pytest.fixture
def shuffles_beside_crowds(spark, crowded_dir, as_large, monkeypatch):
    """Run a query on ``crowded_dir`` as a large input, check that its result is unchanged, and return its shuffles."""

    def check(name):
        expected = QUERIES[name](spark, crowded_dir).toArrow()
        as_large()
        monkeypatch.setattr(gathering, "TASK_ROWS", 50)
        result = QUERIES[name](spark, crowded_dir)
        shuffles = get_shuffles(result)
        assert expected.num_rows > 120
        assert_same_rows(result, expected)
        return shuffles

    return check


def test_legs_shuffle_hot_keys_separately(shuffles_beside_crowds):
    assert shuffles_beside_crowds("option_legs") == [
        (schemas.CURVE_KEY, 24),
        (schemas.LEG_KEY, 8),
    ]


def test_iv_solver_shuffles_hot_keys_separately(shuffles_beside_crowds):
    assert shuffles_beside_crowds("solve_implied_vol") == [
        (schemas.CURVE_KEY, 24),
        (schemas.QUOTE_KEY, 8),
    ]


@pytest.fixture
def moves_by_curve(spark, as_large, monkeypatch):
    """Get the partition count of each shuffle by underlying or curve in a model's final pass, with auto-broadcast off."""

    def check(model, data_dir):
        expected = model(spark, data_dir).toArrow()
        as_large()
        monkeypatch.setattr(gathering, "TASK_ROWS", 50)
        with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            result = model(spark, data_dir)
            partition_counts = [
                count for keys, count in get_shuffles(result) if "stocks_id" in keys
            ]
            assert_same_rows(result, expected, atol=1e-9)
        assert expected.num_rows >= 120
        assert not [
            table
            for table in spark.catalog.listTables()
            if table.name.startswith("volmill_scratch")
        ]
        return partition_counts

    return check


@pytest.mark.parametrize(
    ("folder", "n_buckets"), [("chains_dir", 24), ("crowded_dir", 25)]
)
def test_examples_join_curve_levels_in_small_partitions(
    request, moves_by_curve, folder, n_buckets
):
    def impute(spark, data_dir):
        return imputation.impute_missing_iv(QUERIES["dedup_quotes"](spark, data_dir))

    assert moves_by_curve(impute, request.getfixturevalue(folder)) == [n_buckets]


def test_delta_skew_shuffles_regular_curves_once_despite_hot_keys(
    shuffles_beside_crowds,
):
    curve_shuffle, *hot_key_shuffles = shuffles_beside_crowds("delta_skew")
    assert curve_shuffle == (schemas.CURVE_KEY, 24)
    assert hot_key_shuffles[-1] == (schemas.LEG_KEY, 8)


@pytest.mark.parametrize(
    ("folder", "n_buckets"), [("chains_dir", 24), ("crowded_dir", 25)]
)
def test_anomaly_scoring_reuses_leg_bucketing(
    request, moves_by_curve, folder, n_buckets
):
    assert moves_by_curve(
        QUERIES["quote_anomaly_scores"], request.getfixturevalue(folder)
    ) == [n_buckets]
