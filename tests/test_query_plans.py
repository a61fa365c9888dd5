"""Tests for the physical plan properties that determine how the core queries scale."""

import re
from datetime import date

import pytest

from volmill.functions.time import ANCHORED_SESSION, epoch_outside_dates
from volmill.operators import activity, curves, dedup, screens, term_structure
from volmill.operators.bars import minute_closes, normalize_bars
from volmill.operators.calendar import whole_years, within_years
from volmill.operators.pairs import option_pairs
from volmill.operators.pulls import Pull, filter_pull_bounds
from volmill.operators.realized import realized_vol
from volmill.sources.datasets import load


@pytest.fixture
def quotes(spark, data_dir):
    return load(spark, data_dir, "option_quotes")


@pytest.fixture
def bars(spark, data_dir):
    return normalize_bars(load(spark, data_dir, "minute_bars"))


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE), plan

    return capture_plan


def test_curve_headers_use_one_scan_and_no_join_or_window(quotes, explain):
    nodes, plan = explain(curves.headers_from_pairs(option_pairs(quotes)))
    assert (
        nodes.count("Scan") == 1
        and nodes[nodes.index("Exchange") - 1] == "HashAggregate"
    )
    assert not re.search("Python|SortAggregate|Window|Join", " ".join(nodes))
    assert "option_symbol" not in plan


def test_all_intervals_share_one_scan_and_one_shuffle(bars, explain):
    nodes, plan = explain(realized_vol(bars))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, 1)
    assert "Exchange" not in nodes[nodes.index("Generate") :]
    assert "ReadSchema: struct<ticker:string,window_start:bigint,close:double>" in plan


def test_minute_closes_aggregates_ticks_to_one_row_per_minute(spark):
    ticks = spark.range(1_000_000).selectExpr(
        "'AAA' AS symbol",
        "DATE '2025-01-06' AS trade_date",
        "int(id * 80) AS clock_ms",
        "double(id) AS close",
    )
    closes = minute_closes(ticks, [ANCHORED_SESSION])
    assert closes.count() == 391
    assert (
        closes.where("clock_ms % 60000 <> 59920").first().clock_ms
        == ANCHORED_SESSION.end_ms
    )


def test_processed_date_filter_is_pushed_down(spark, data_dir, explain):
    pending = load(spark, data_dir, "minute_bars").where(
        epoch_outside_dates("window_start", [date(2025, 1, 6)])
    )
    assert (
        "LessThan(window_start,17361396"
        in re.search("PushedFilters: (.*)", explain(pending)[1])[1]
    )


def test_session_completeness_uses_one_shuffle_and_no_sort(bars, explain):
    nodes, _ = explain(activity.session_completeness(bars))
    assert nodes.count("Exchange") == 1 and "Sort" not in nodes


def test_dedup_removes_duplicates_map_side_before_single_shuffle(quotes, explain):
    nodes, _ = explain(dedup.dedup_quotes(quotes))
    assert nodes.count("Exchange") == 1
    assert re.search("Aggregate|WindowGroupLimit", nodes[nodes.index("Exchange") - 1])


def test_top_movers_applies_window_group_limit_before_shuffle(quotes, explain):
    nodes, _ = explain(
        screens.top_vol_movers(
            term_structure.tenor_series(curves.atm_vol(option_pairs(quotes)))
        )
    )
    assert "WindowGroupLimit Exchange" in " ".join(nodes)


def test_year_and_pull_bound_filters_are_pushed_down(quotes, explain):
    def get_pushed_filters(df):
        return re.search("PushedFilters: (.*)", explain(df)[1])[1]

    assert "GreaterThanOrEqual(c_date,2025-01-01)" in get_pushed_filters(
        option_pairs(within_years(quotes, whole_years(2025)))
    )
    pushed_filters = get_pushed_filters(
        filter_pull_bounds(quotes, Pull(date(2025, 1, 1), date(2025, 3, 27)))
    )
    assert all(
        bound in pushed_filters
        for bound in ("(c_date,2025-03-27)", "(dte,30)", "(delta,-0.5)")
    )
