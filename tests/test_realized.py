"""Tests for bar normalization and realized volatility against hand-calculated results."""

import math
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import bar, make_bars_df
from tests.support import assert_same_rows, values
from volmill.operators import activity
from volmill.operators.bars import normalize_bars
from volmill.operators.realized import (
    CLOCK_SUM_GATED,
    OVERNIGHT_SUM,
    PROFILES,
    realized_vol,
    rolling_realized_vol,
)

TIMES = ["09:28", "09:29", "09:30", "09:33", "09:34", "15:59", "16:00"]
EXAMPLE_DAY_BARS = [
    bar(f"2024-01-02T{time}", 99.0 + i, "aaa") for i, time in enumerate(TIMES)
]


def make_normalized_bars(spark, bars):
    return normalize_bars(make_bars_df(spark, bars))


def make_minute_bars(start_minute, count, ticker="AAA"):
    return [
        bar(f"2024-01-02T{m // 60:02d}:{m % 60:02d}", 100.0 + m % 3, ticker)
        for m in range(start_minute, start_minute + count)
    ]


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (
            "anchored_mean",
            [
                (1, 4, 9.615307533e-05, 5.906947433),
                (5, 2, 9.426773602e-05, 2.615640497),
            ],
        ),
        (
            "clock_mean",
            [
                (1, 4, 9.429440250e-05, 5.849577145),
                (5, 2, 9.246345761e-05, 2.590487965),
            ],
        ),
        (
            "overnight_sum",
            [
                (1, 4, 3.771776100e-04, 0.308299785),
                (5, 2, 1.849269152e-04, 0.215873997),
            ],
        ),
        ("clock_sum_gated", []),
    ],
)
def test_realized_vol_matches_hand_calculated_values(spark, profile, expected):
    daily_vol = realized_vol(
        make_normalized_bars(spark, EXAMPLE_DAY_BARS), PROFILES[profile], [1, 5]
    )
    assert values(daily_vol, "k", "n_ret", "rv", "sigma_annualized") == [
        pytest.approx(row) for row in expected
    ]


@pytest.mark.parametrize("profile", PROFILES)
def test_full_day_bucket_counts_match_across_profiles(spark, profile):
    daily_vol = realized_vol(
        make_normalized_bars(spark, make_minute_bars(540, 481)), PROFILES[profile]
    )
    assert values(daily_vol, "k", "n_buckets") == [
        (1, 391),
        (5, 79),
        (15, 27),
        (30, 14),
    ]


def test_gated_profile_requires_330_returns_only_at_one_minute_interval(spark):
    bars = make_normalized_bars(
        spark,
        make_minute_bars(570, 330, "SHORT") + make_minute_bars(570, 331, "ENOUGH"),
    )
    daily_vol = realized_vol(bars, CLOCK_SUM_GATED, [1, 60])
    assert values(daily_vol, "symbol", "k") == [
        ("ENOUGH", 1),
        ("ENOUGH", 60),
        ("SHORT", 60),
    ]


def test_mean_and_sum_estimators_match_for_390_minute_day(spark):
    bars = make_normalized_bars(spark, make_minute_bars(570, 391))
    vol_from_mean = realized_vol(
        bars, replace(PROFILES["clock_mean"], minutes_per_day=390)
    )
    vol_from_sum = realized_vol(bars, CLOCK_SUM_GATED)
    assert values(vol_from_mean, "sigma_annualized") == pytest.approx(
        values(vol_from_sum, "sigma_annualized")
    )


def test_overnight_returns_span_days_but_not_symbols(spark):
    bars = [
        bar("2024-01-02T10:00", 100.0),
        bar("2024-02-20T10:00", 110.0),
        bar("2024-02-21T10:00", 7.0, "BBB"),
    ]
    assert values(
        realized_vol(make_normalized_bars(spark, bars), OVERNIGHT_SUM, [5]),
        "symbol",
        "n_ret",
        "rv",
    ) == [
        ("AAA", 0, None),
        ("AAA", 1, pytest.approx(math.log(1.1) ** 2)),
        ("BBB", 0, None),
    ]


def test_realized_vol_is_invariant_to_price_scale_epoch_unit_schema_and_duplicates(
    spark,
):
    bars = make_bars_df(spark, EXAMPLE_DAY_BARS)
    short_schema_bars = bars.selectExpr(
        "upper(ticker) AS ticker", "window_start DIV 1000000 AS t", "close * 7 AS c"
    )
    duplicated_bars = short_schema_bars.union(short_schema_bars).repartition(5)
    assert_same_rows(
        realized_vol(normalize_bars(duplicated_bars)),
        realized_vol(normalize_bars(bars)),
    )


def test_epoch_unit_is_inferred_from_digit_count(spark):
    valid_epochs = [1704205740 * 10**power for power in (0, 3, 6, 9)] + [
        1704205799999999999
    ]
    invalid_epochs = [None, 0, -1, 999999999, 17042057400, 9999999999]
    bars = make_bars_df(
        spark,
        [
            {"ticker": "AAA", "window_start": epoch}
            for epoch in valid_epochs + invalid_epochs
        ],
    )
    assert values(normalize_bars(bars), "epoch_ms") == [1704205740000] * 4 + [
        1704205799999
    ]
    assert values(normalize_bars(bars, unit="s"), "epoch_ms") == [
        999999999000,
        1704205740000,
    ]
    with pytest.raises(ValueError, match="Unknown epoch unit"):
        normalize_bars(bars, unit="days")


def test_local_time_follows_daylight_saving(spark):
    utc_timestamps = ["2024-03-08T14:29Z", "2024-03-11T13:29Z"]
    bars = [
        {"ticker": "AAA", "window_start": int(datetime.fromisoformat(ts).timestamp())}
        for ts in utc_timestamps
    ]
    assert values(make_normalized_bars(spark, bars), "ts_ny") == [
        datetime(2024, 3, 8, 9, 29),
        datetime(2024, 3, 11, 9, 29),
    ]


def test_ewma_matches_recursive_formula_over_long_history(spark):
    daily_variance = spark.range(25_000).selectExpr(
        "'AAA' AS symbol",
        "date_add(DATE '1950-01-01', int(id)) AS trade_date",
        "(1 + id * 7 % 13) / 1e4 AS variance",
    )
    expected, ewma_variance = [], 1 / 1e4
    for day in range(25_000):
        ewma_variance = 0.94 * ewma_variance + 0.06 * (1 + day * 7 % 13) / 1e4
        expected.append(math.sqrt(252 * ewma_variance))
    actual = [
        vol
        for _, vol in values(
            rolling_realized_vol(daily_variance), "trade_date", "vol_ewma"
        )
    ]
    assert actual == pytest.approx(expected, rel=1e-11)


def test_session_completeness_counts_leading_and_trailing_gaps(spark):
    bars = (
        make_minute_bars(569, 391, "FULL")
        + make_minute_bars(569, 64, "EARLY")
        + make_minute_bars(959, 1, "LATE") * 2
    )
    report = activity.session_completeness(make_normalized_bars(spark, bars))
    assert values(
        report,
        "symbol",
        "n_bars",
        "n_minutes",
        "first_minute",
        "last_minute",
        "longest_gap",
    ) == [
        ("EARLY", 64, 64, 0, 63, 327),
        ("FULL", 391, 391, 0, 390, 0),
        ("LATE", 2, 1, 390, 390, 390),
    ]


def test_gap_of_exactly_fifteen_minutes_does_not_split_activity_run(spark):
    bars = [
        bar(f"2024-01-02T{time}", None) for time in ("10:00:00", "10:15:00", "10:30:01")
    ]
    runs = activity.activity_runs(make_normalized_bars(spark, bars)).withColumn(
        "length", F.expr("last_ms - first_ms")
    )
    assert values(runs, "n_bars", "length") == [(1, 0), (2, 900_000)]
