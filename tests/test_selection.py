"""Tests for ticker lists, calendars, delta bands, deduplication and order statistics."""

import statistics
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_holidays_df, make_quote, make_quotes_df, table
from tests.support import assert_same_rows, values
from volmill.operators import calendar, dedup
from volmill.operators.components import connected_components
from volmill.operators.order_statistics import exact_summary
from volmill.operators.pulls import Pull, filter_delta_band
from volmill.operators.universe import symbol_universe
from volmill.schemas import DATE, DOUBLE, INT, columns
from volmill.sources.scans import read_reference_list
from volmill.sources.values import create_local_dataframe


@pytest.mark.parametrize(
    ("text", "options", "bars"),
    [
        (
            'Ticker,name\n aapl ,"A, Inc."\nAAPL,\n,x\nNA,\n',
            ["AAPL", "NA", "aapl"],
            ["AAPL", "NA"],
        ),
        ("ticker,SYMBOL\nold,new\n", ["new"], ["OLD"]),
        ("symbol,Symbol\nlower,title\n", ["lower"], ["TITLE"]),
        ("\N{BYTE ORDER MARK}Symbol\r\n007\r\n", ["007"], ["007"]),
    ],
)
def test_symbol_universe_selects_csv_column_per_feed(
    spark, tmp_path, text, options, bars
):
    (tmp_path / "list.csv").write_text(text)
    tickers = read_reference_list(spark, str(tmp_path / "list.csv"))
    assert values(symbol_universe(tickers, "options"), "symbol") == options
    assert values(symbol_universe(tickers, "bars"), "symbol") == bars


def test_symbol_universe_raises_on_missing_symbol_column(spark):
    with pytest.raises(ValueError, match="needs a column named symbol or ticker"):
        symbol_universe(spark.range(1), "options")


def test_trading_days_skip_weekends_and_holidays(spark):
    days = calendar.trading_days(
        make_holidays_df(spark, date(2024, 1, 15)), date(2024, 1, 12), date(2024, 1, 16)
    )
    assert values(days, "trade_date") == [date(2024, 1, 12), date(2024, 1, 16)]


def test_date_chunks_cover_range_without_gaps_or_overlap(spark):
    start, end = date(2025, 1, 1), date(2025, 3, 27)
    ranges = create_local_dataframe(
        spark,
        [(start, end), (end, start), (None, end)],
        columns(start_date=DATE, end_date=DATE),
    )
    assert values(
        calendar.date_chunks(ranges), "chunk_no", "chunk_start", "chunk_end"
    ) == [
        (1, start, date(2025, 1, 31)),
        (2, date(2025, 2, 1), date(2025, 3, 3)),
        (3, date(2025, 3, 4), end),
    ]
    with pytest.raises(ValueError):
        calendar.date_chunks(ranges, 0)


def test_date_range_expands_to_whole_years():
    assert calendar.whole_years(start=date(2005, 6, 1), end=date(2006, 1, 1)) == range(
        2005, 2007
    )
    assert calendar.whole_years() is None
    with pytest.raises(ValueError):
        calendar.whole_years(start=date(2005, 6, 1))


def test_pull_spec_rejects_start_after_end():
    with pytest.raises(ValueError):
        Pull(date(2025, 1, 2), date(2025, 1, 1))


def test_delta_band_filter_is_inclusive_signed_and_case_sensitive(spark):
    cases = [
        ("C", 0.2),
        ("C", 0.5),
        ("C", 0.51),
        ("P", -0.2),
        ("P", -0.5),
        ("P", 0.3),
        ("c", 0.3),
        ("C", None),
    ]
    quotes = make_quotes_df(
        spark,
        [make_quote(call_put=option_type, delta=delta) for option_type, delta in cases],
    )
    assert values(filter_delta_band(quotes, 0.2, 0.5), "delta") == [
        -0.5,
        -0.2,
        0.2,
        0.5,
    ]
    assert filter_delta_band(quotes.drop("delta"), 0.2, 0.5).count() == len(cases)


def test_dedup_keeps_first_record_even_if_less_complete(spark):
    quotes = make_quotes_df(
        spark, [make_quote(iv=None), make_quote(), make_quote(call_put="c")]
    ).repartition(3)
    deduplicated = dedup.dedup_quotes(quotes)
    assert values(deduplicated, "ingest_seq", "iv") == [(1, None), (3, 0.25)]
    assert_same_rows(dedup.dedup_quotes(deduplicated), deduplicated)


def test_dedup_uses_available_key_columns(spark):
    quotes = make_quotes_df(spark, [make_quote(), make_quote(call_put="P")])
    assert dedup.dedup_quotes(quotes.select("stocks_id", "iv")).count() == 1
    assert dedup.dedup_quotes(quotes.select("iv")).count() == 2


def test_union_batches_handles_schema_drift_and_preserves_batch_order(spark):
    quotes = make_quotes_df(spark, [make_quote()]).drop("ingest_seq")
    unioned = dedup.union_batches([quotes.drop("bid"), quotes.drop("iv")])
    assert values(unioned, "batch_no", "iv", "bid") == [(1, 0.25, None), (2, None, 5.0)]
    renamed = dedup.union_batches(
        [quotes.replace("AAA", symbol) for symbol in ("OLD", "NEW")]
    )
    assert values(dedup.combine_symbols(renamed), "symbol") == ["OLD"]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.floats(-1e9, 1e9) | st.sampled_from([0.3, 0.30001]), min_size=1),
        min_size=10,
        max_size=30,
    )
)
def test_distributed_median_is_exact(spark, samples):
    rows = [
        {"group": group or None, "value": value}
        for group, sample in enumerate(samples)
        for value in sample
    ]
    summary = exact_summary(
        table(spark, rows, columns(group=INT, value=DOUBLE)), ["group"], "value"
    )
    expected = [
        (group or None, len(sample), statistics.median(sample))
        for group, sample in enumerate(samples)
    ]
    assert values(summary, "group", "n", "median") == expected


def test_connected_components_resolves_long_unordered_chains(spark):
    # Two chains of 509 nodes, one with even IDs and one with odd IDs, each linked in permuted order.
    edges = spark.range(2 * 508).selectExpr(
        "id DIV 2 * 101 % 509 * 2 + id % 2 AS a",
        "(id DIV 2 + 1) * 101 % 509 * 2 + id % 2 AS b",
    )
    roots = connected_components(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    assert values(roots, "node", "root") == [
        (node, node % 2) for node in range(2, 2 * 509)
    ]
