"""Tests for the bucketed minute closes table and the closes carried forward for the overnight profile."""

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import bar, make_bars_df
from tests.support import assert_same_rows, parquet_mtimes, values
from volmill.functions.text import extract_file_date
from volmill.operators import bars as bar_operators
from volmill.operators.bars import repartition_session_closes, normalize_bars
from volmill.operators.realized import (
    OVERNIGHT_SUM,
    PROFILES,
    SESSIONS,
    realized_vol,
    realized_vol_from_closes,
)
from volmill.plans import overnight
from volmill.sources.minute_closes import MinuteCloses

MON, TUE, WED, THU = DAYS = [date(2025, 2, 10) + timedelta(n) for n in range(4)]
BOUNDARY_TIMES = [
    "09:28:59",
    "09:29:00",
    "09:30:00",
    "15:59:00",
    "15:59:30",
    "16:00:00",
    "16:00:30",
    "16:01:00",
]


def session(day, *tickers):
    rng = random.Random(day.day)
    times = BOUNDARY_TIMES + [
        f"10:{rng.randrange(40):02d}:{rng.choice(['00', '30'])}" for _ in range(30)
    ]
    return [
        bar(f"{day}T{time}", rng.uniform(99, 101), ticker)
        for ticker in tickers
        for time in times
    ]


def make_normalized_bars(spark, rows):
    return normalize_bars(make_bars_df(spark, rows)).withColumn(
        "file_date", extract_file_date("source_file")
    )


@pytest.fixture
def closes(spark, tmp_path):
    return MinuteCloses(spark, str(tmp_path / "it's here"), n_buckets=3)


@pytest.fixture
def exchanges(capsys):
    def get_exchanges(df):
        df.explain()
        return re.findall(
            r"Exchange \w+\(([a-z_]+)#\d+, ([a-z_0]+)", capsys.readouterr().out
        )

    return get_exchanges


def test_all_profiles_use_bucketed_closes_without_shuffling_them(
    spark, closes, exchanges
):
    late_bars = [
        bar(f"{MON}T15:59:00", 200.0, "A", source_file=name)
        for name in (f"{TUE}.parquet", "undated")
    ]
    bars = make_normalized_bars(
        spark, session(MON, "A", "B") + session(TUE, "A") + late_bars
    )
    closes.land(bars)
    for profile in PROFILES.values():
        daily = realized_vol_from_closes(closes.read(), profile)
        # Only the overnight return needs a shuffle, of just one row per day and interval.
        assert len(exchanges(daily)) == profile.overnight and (
            "symbol",
            "trade_date",
        ) not in exchanges(daily)
        assert_same_rows(daily, realized_vol(bars, profile))
    assert (
        len(parquet_mtimes(closes.path.removeprefix("file:") + f"/file_date={MON}"))
        <= closes.n_buckets
    )


def test_target_partitions_are_overwritten_or_cleared_and_others_pruned_on_read(
    spark, closes
):
    late_bar = bar(f"{MON}T12:00", 1.0, "A", source_file=f"{WED}.parquet")
    closes.land(
        make_normalized_bars(
            spark, [bar(f"{day}T10:00", 1.0, "A") for day in DAYS] + [late_bar]
        )
    )
    closes.land(
        make_normalized_bars(spark, [bar(f"{TUE}T10:00", 2.0, "B")]), [TUE, WED, None]
    )
    assert closes.dates_held([WED]) == {MON, WED}
    for path in parquet_mtimes(closes.path.removeprefix("file:") + f"/file_date={THU}"):
        path.write_bytes(b"made-up bytes that are no Parquet")
    assert values(closes.read([MON, TUE, WED]), "trade_date", "symbol") == [
        (MON, "A"),
        (TUE, "B"),
    ]


def test_reregistered_table_preserves_bucketing(spark, closes, exchanges):
    closes.land(make_normalized_bars(spark, session(MON, "A")))
    expected = closes.read().toArrow()
    base_dir = closes.path.removesuffix("/closes")
    spark.sql(f"DROP TABLE {closes.name}")
    reopened = MinuteCloses(spark, base_dir)
    assert_same_rows(reopened.read(), expected)
    assert exchanges(realized_vol_from_closes(reopened.read())) == []
    with pytest.raises(ValueError, match="has 3 buckets"):
        MinuteCloses(spark, base_dir, n_buckets=4)


def test_skewed_day_is_preaggregated_before_repartitioning(spark):
    ticks = spark.range(3 * bar_operators.HOT_DAY_BARS).selectExpr(
        "IF(id % 1000 = 0, 'THIN', 'HOT') AS symbol",
        "DATE '2025-01-06' AS trade_date",
        "int(35000000 + id * 60) AS clock_ms",
        "1 + sin(id) / 9 AS close",
    )
    repartitioned = repartition_session_closes(ticks, SESSIONS)
    assert (
        repartitioned.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1000
    )
    assert_same_rows(
        realized_vol_from_closes(repartitioned), realized_vol_from_closes(ticks)
    )


@pytest.fixture
def history():
    """Build bars by day, where B has a two-day gap, C is listed late, and D ends a day with a null close."""
    tickers_by_day = {MON: "ABD", TUE: "A", WED: "ACD", THU: "ABC"}
    bars_by_day = {
        day: session(day, *tickers) for day, tickers in tickers_by_day.items()
    }
    bars_by_day[MON].append(bar(f"{MON}T16:00:59", None, "D"))
    return bars_by_day


def recompute_realized_vol(spark, history, **options):
    return realized_vol(
        make_normalized_bars(spark, sum(history.values(), [])), OVERNIGHT_SUM, **options
    )
