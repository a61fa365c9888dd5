"""Tests that run queries on small synthetic inputs and compare the output with hand-calculated results."""

from datetime import date, datetime, timedelta
from math import exp, nan, pi, sqrt

import pytest

from tests.builders import (
    bar,
    make_call_put_pair,
    with_ingest_seq,
    make_quote,
    write_parquet,
)
from tests.odd_tables import write_empty_tables
from volmill.queries import all_queries
from volmill.sources.datasets import INPUT_TABLES


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows and return the selected columns as sorted tuples, nulls first."""

    def run_query(query_name, columns, quotes=(), bars=(), **tables):
        write_empty_tables(tmp_path)
        for table_name, rows in {
            "option_quotes": with_ingest_seq(quotes),
            "minute_bars": bars,
            **tables,
        }.items():
            write_parquet(
                tmp_path / f"{table_name}.parquet", rows, INPUT_TABLES[table_name]
            )
        result_rows = (
            all_queries()[query_name](spark, str(tmp_path))
            .select(columns.split())
            .collect()
        )
        return sorted(
            map(tuple, result_rows),
            key=lambda row: [(value is not None, value) for value in row],
        )

    return run_query


def about(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def jan(day):
    return date(2024, 1, day)


def make_priced_pair(strike, call_price, put_price, **shared_fields):
    return make_call_put_pair(
        {"bid": call_price, "ask": call_price},
        {"bid": put_price, "ask": put_price},
        price_strike=strike,
        **shared_fields,
    )


def path(day, log_prices, ticker="AAA"):
    """Build bars from a mapping of minutes after 10:00 to log prices."""
    start_time = datetime.fromisoformat(f"{day}T10:00")
    return [
        bar(
            (start_time + timedelta(minutes=offset)).isoformat(), exp(log_price), ticker
        )
        for offset, log_price in log_prices.items()
    ]


def test_parity_implied_forward(run):
    quotes = (
        make_priced_pair(90, 13, 1.24)
        + make_priced_pair(110, 1, 8.84)
        + make_call_put_pair(bid=6.0)
    )
    quotes += (
        make_priced_pair(90, 2, 1, stocks_id=2)
        + make_priced_pair(110, 2, 1, stocks_id=2)
        + make_priced_pair(90, 2, 1, stocks_id=3)
    )
    actual = run(
        "parity_implied_forward", "stocks_id n_points discount forward", quotes
    )
    assert actual == about((1, 2, 0.98, 102.0), (2, 2, 0.0, None))


def test_smile_fit_errors(run):
    quotes = make_call_put_pair(stocks_id=2)
    for log_moneyness, iv in ((-0.1, 0.3), (0, 0.2), (0.1, 0.2), (0.5, 0.9)):
        quotes += make_call_put_pair(
            price_strike=100 * exp(log_moneyness),
            iv=iv,
            underlying_price=100.0,
            dte=365,
        )
    actual = run(
        "smile_fit_errors", "stocks_id n_points mean_error rmse max_abs_error", quotes
    )
    assert actual == about((1, 3, 0.1 / 3, sqrt(0.005 / 3), 0.05))


def test_maturity_matrix(run):
    quotes = [
        row
        for n in range(1, 7)
        for row in make_call_put_pair(expiration_date=jan(10 + n), iv=n / 8)
    ]
    actual = run(
        "maturity_matrix",
        "stocks_id front_expiry iv_1 iv_2 iv_5 term_spread",
        quotes + make_call_put_pair(stocks_id=2),
    )
    assert actual == [
        (1, jan(11), 0.125, 0.25, 0.625, 0.125),
        (2, date(2024, 3, 15), 0.25, None, None, None),
    ]


def test_top_vol_movers(run):
    iv_moves = {1: (2, 0.25, 0.5), 2: (2, 0.5, 0.25), 3: (1, 0.25, 4.0)} | {
        n: (8, 1.0, 1 + n / 128) for n in range(4, 14)
    }
    quotes = []
    for stocks_id, (day, iv_before, iv_after) in iv_moves.items():
        quotes += make_call_put_pair(stocks_id=stocks_id, c_date=jan(day), iv=iv_before)
        quotes += make_call_put_pair(stocks_id=stocks_id, c_date=jan(9), iv=iv_after)
    actual = run("top_vol_movers", "mover_rank stocks_id iv_change", quotes)
    assert actual[:3] + actual[9:] == [
        (1, 1, 0.25),
        (2, 2, -0.25),
        (3, 13, 13 / 128),
        (10, 6, 6 / 128),
    ]


def test_sector_vol_summary(run):
    quotes = [
        row
        for n, iv in enumerate((0.2, 0.4, 0.9))
        for row in make_call_put_pair(stocks_id=n, symbol="ABC"[n], iv=iv)
    ]
    sectors = [("a ", "chips"), ("A", "Fuel"), ("A", None), ("B", "Fuel")]
    watchlist = [{"symbol": symbol, "sector": sector} for symbol, sector in sectors]
    actual = run(
        "sector_vol_summary",
        "scope sector n_underlyings mean_iv median_iv",
        quotes,
        watchlist=watchlist,
    )
    assert actual == about(
        ("all", None, 3, 0.5, 0.4),
        ("sector", None, 1, 0.9, 0.9),
        ("sector", "Fuel", 2, 0.3, 0.3),
    )


def test_extraction_grid(run):
    boundary_call = make_quote(c_date=date(2025, 1, 31), dte=30)
    put = make_quote(c_date=date(2025, 2, 1), dte=0, call_put="P", delta=-0.2)
    quotes = [
        boundary_call,
        boundary_call,
        put,
        boundary_call | {"dte": 31},
        boundary_call | {"delta": None},
        boundary_call | {"symbol": "aaa"},
    ]
    actual = run(
        "extraction_grid",
        "chunk_end side n_quotes",
        quotes,
        watchlist=[{"symbol": "AAA"}],
    )
    chunk_ends = (
        [date(2025, 1, 31)] * 2 + [date(2025, 3, 3)] * 2 + [date(2025, 3, 27)] * 2
    )
    assert actual == list(zip(chunk_ends, "CPCPCP", [2, 0, 0, 1, 0, 0], strict=True))


def test_rank_strikes(run):
    spot_by_strike = {90: 100, 95: 105, 100: 100, 110: 100}
    quotes = [
        row
        for strike, spot in spot_by_strike.items()
        for row in make_call_put_pair(price_strike=strike, underlying_price=spot)
    ]
    actual = run("rank_strikes", "k rn_below rn_above", quotes)
    assert actual == [(90, 3, None), (95, 2, None), (100, 1, 1), (110, None, 2)]


def test_strike_arbitrage_checks(run):
    bid_ask_by_strike = {
        90: (9, 10),
        100: (11, 12),
        105: (None, 1),
        110: (0, 2),
        120: (2, 3),
    }
    quotes = [
        make_quote(price_strike=strike, bid=bid, ask=ask)
        for strike, (bid, ask) in bid_ask_by_strike.items()
    ]
    quotes += [
        make_quote(call_put="P", price_strike=90),
        make_quote(call_put="P", bid=1, ask=2),
    ]
    actual = run("strike_arbitrage_checks", "side k kind excess", quotes)
    assert actual == [
        ("c", 100, "butterfly", 5),
        ("c", 100, "vertical", 1),
        ("p", 90, "vertical", 3),
    ]


def test_delta_skew(run):
    points = [
        (0.125, 0.2),
        (0.125, 0.4),
        (0.5, 0.15),
        (-0.25, 0.5),
        (-0.75, 0.1),
        (-1.0, 4.0),
        (None, 4.0),
    ]
    quotes = [
        make_quote(price_strike=n, call_put="CP"[n > 2], delta=delta, iv=iv)
        for n, (delta, iv) in enumerate(points)
    ]
    actual = run(
        "delta_skew",
        "call_25 put_25 call_50 put_50 risk_reversal butterfly",
        [*quotes, make_quote(stocks_id=2)],
    )
    assert actual == about(
        (None, None, 0.25, None, None, None), (0.25, 0.5, 0.15, 0.3, -0.25, 0.15)
    )


def test_model_free_variance(run):
    quotes = (
        make_priced_pair(50, 52, 1)
        + make_priced_pair(80, 0, 1)
        + make_priced_pair(100, 6, 4)
        + make_priced_pair(200, 2, 99)
    )
    quotes += make_priced_pair(90, 2, 1, stocks_id=2)
    # Strike intervals of 50, 75 and 100 give 50 * 1 / 2500 + 75 * 4 / 10000 + 100 * 2 / 40000 = 0.055.
    expected_variance = 2 * exp(0.008) / 0.2 * 0.055
    actual = run(
        "model_free_variance", "n_points k_min k_max swap_var swap_vol iv_atm", quotes
    )
    assert actual == about(
        (3, 50.0, 200.0, expected_variance, sqrt(expected_variance), 0.25)
    )


def test_delta_hedged_pnl(run):
    next_session_quote = make_quote(
        c_date=jan(16), bid=7, ask=7, underlying_price=104, iv=0.28
    )
    quotes = [
        make_quote(c_date=jan(12), bid=4, ask=6),
        make_quote(c_date=jan(13)),
        next_session_quote,
        make_quote(c_date=jan(18)),
    ]
    columns = "c_date next_date mid next_mid pnl vega_pnl other_pnl"
    actual = run(
        "delta_hedged_pnl", columns, quotes, market_holidays=[{"holiday_date": jan(15)}]
    )
    assert actual == about((jan(12), jan(16), 5.0, 7.0, 1.0, 0.75, 0.25))


def test_resample_bars(run):
    closes = {"09:29": 9, "09:30": 1, "09:31": 0, "09:34": 2, "09:35": 2, "16:00": 9}
    bars = [bar(f"{jan(2)}T{time}", close) for time, close in closes.items()] + [
        bar(f"{jan(2)}T09:34", 3, volume=None)
    ]
    actual = run("resample_bars", "k open high low close volume n_bars", bars=bars)
    assert actual[:2] == [(5, 1, 3, 1, 3, 100, 2), (5, 2, 2, 2, 2, 100, 1)]
    assert actual[2:] == [(k, 1, 3, 1, 2, 200, 3) for k in (15, 30, 390)]


def test_realized_beta(run):
    bars = path(jan(2), {0: 0, 5: 0.01, 10: -0.01, 20: 0.5}, "QZINDX") + path(
        jan(2), {0: 0, 5: 0}, "FLAT"
    )
    bars += path(jan(2), {0: 0, 5: 0.02, 10: 0, 20: 1})
    actual = run(
        "realized_beta", "symbol month_start n_obs beta correlation", bars=bars
    )
    assert actual == about(
        ("AAA", jan(1), 2, 1.2, sqrt(0.9)), ("FLAT", jan(1), 1, 0.0, None)
    )


def test_jump_variation(run):
    bars = (
        path(jan(2), {0: 0, 5: 0.01, 30: -0.09})
        + path(jan(3), {0: 0, 5: 0, 10: 0})
        + path(jan(4), {0: 0, 5: 1})
    )
    actual = run(
        "jump_variation", "trade_date rv_up rv_down bipower jump_share", bars=bars
    )
    assert actual == about(
        (jan(2), 1e-4, 0.01, pi / 2000, 1 - pi / 20.2), (jan(3), 0.0, 0.0, 0.0, None)
    )


def test_intraday_vol_profile_across_dst_transition(run):
    bars = path("2025-03-07", {0: 0, 5: 0.01, 15: 1}) + path(
        "2025-03-10", {0: 0, 5: 0.03, 10: 0.04}
    )
    actual = run(
        "intraday_vol_profile",
        "bucket_time n_ret mean_sq_return variance_share",
        bars=bars,
    )
    assert actual == about(("10:04", 2, 5e-4, 5 / 6), ("10:09", 1, 1e-4, 1 / 6))


def test_bar_price_spikes(run):
    bars = path(jan(2), {0: 0, 1: 0.04, 9: 0, 10: 0.02, 11: 0}) + path(
        jan(3), {0: 1, 1: 0, 2: -1}
    )
    actual = run("bar_price_spikes", "t_bucket r next_r variance_share", bars=bars)
    assert actual == about((datetime(2024, 1, 2, 10, 1), 0.04, -0.04, 0.8))


def test_volatility_signature(run):
    bars = path(jan(2), {0: 0, 1: 0.01, 60: 0.03}) + path(jan(2), {0: 0}, "ONCE")
    actual = run(
        "volatility_signature", "k profile n_days mean_sigma ratio_to_k30", bars=bars
    )
    expected_mean_stats = 1, sqrt(2.5e-4 * 252 * 1440), sqrt(18.75)
    expected_sum_stats = 1, sqrt(5e-4 * 252), sqrt(1.25)
    assert len(actual) == 12
    assert actual[:3] == about(
        (1, "anchored_mean", *expected_mean_stats),
        (1, "clock_mean", *expected_mean_stats),
        (1, "overnight_sum", *expected_sum_stats),
    )


def test_variance_risk_premium(run):
    bars = [
        row
        for day, log_return in ((2, 0.5), (3, 0.01), (4, 0.03))
        for row in path(jan(day), {0: 0, 5: log_return})
    ]
    quotes = make_call_put_pair(expiration_date=jan(4)) + make_call_put_pair(
        expiration_date=jan(5)
    )
    actual = run(
        "variance_risk_premium",
        "expiration_date n_days implied_var realized_var premium",
        quotes,
        bars,
    )
    assert actual == about((jan(4), 2, 0.0625, 0.126, -0.0635))


def test_implied_realized_spread(run):
    bars = [row for day in range(1, 22) for row in path(jan(day), {0: 0, 5: 0.01})]
    quotes = [
        row for day in (20, 28, 29) for row in make_call_put_pair(c_date=jan(day))
    ]
    actual = run("implied_realized_spread", "c_date rv_date spread", quotes, bars)
    assert actual == about(
        (jan(20), None, None),
        (jan(28), jan(21), 0.25 - sqrt(0.0252)),
        (jan(29), None, None),
    )


def test_spot_close_reconciliation(run):
    quotes = make_call_put_pair(underlying_price=100) + make_call_put_pair(
        underlying_price=104, expiration_date=jan(19)
    )
    bars = [
        bar(f"{jan(2)}T{time}", close)
        for time, close in (("15:58", 51), ("15:59", 0), ("16:00", 9))
    ]
    columns = "ticker spot bar_close ratio"
    actual = run(
        "spot_close_reconciliation",
        columns,
        quotes + make_call_put_pair(stocks_id=2, symbol=None),
        bars,
    )
    assert actual == [(None, 102, None, None), ("AAA", 102, 51, 2)]


def test_ticker_history(run):
    daily_symbols = [
        (2, "old"),
        (2, "NEW"),
        (3, None),
        (5, "OLD"),
        (8, "NEW"),
        (9, "OLD"),
    ]
    quotes = [
        make_quote(c_date=jan(day), symbol=symbol) for day, symbol in daily_symbols
    ]
    assert run(
        "ticker_history", "first_date last_date ticker n_days is_current", quotes
    ) == [
        (jan(2), jan(5), "OLD", 2, False),
        (jan(8), jan(8), "NEW", 1, False),
        (jan(9), jan(9), "OLD", 1, True),
    ]


def test_quote_revisions(run):
    quotes = [
        make_quote(),
        make_quote(iv=nan),
        make_quote(iv=nan),
        make_quote(iv=None),
        *[make_quote(stocks_id=2, iv=nan)] * 2,
    ]
    actual = run(
        "quote_revisions",
        "stocks_id n_copies n_versions first_seq last_seq first_iv last_iv",
        quotes,
    )
    assert actual == [(1, 4, 3, 1, 4, 0.25, None)]


def test_quote_calendar_gaps(run):
    quotes = [
        make_quote(c_date=day)
        for day in (jan(5), jan(8), jan(9), jan(11), jan(13), jan(17), None)
    ]
    holidays = [{"holiday_date": jan(15)}] * 2
    actual = run(
        "quote_calendar_gaps",
        "gap_start gap_end n_days",
        quotes,
        market_holidays=holidays,
    )
    assert actual == [(jan(10), jan(10), 1), (jan(12), jan(16), 2)]


def test_ledger_missing_ranges(run):
    loads = [
        (1, 10, "ERROR:x"),
        (11, 12, "err"),
        (4, 5, "ok"),
        (6, 6, "SKIP"),
        (20, 19, "ERROR:x"),
    ]
    ledger = [
        {
            "id": n,
            "symbol": "AAA",
            "start_date": str(jan(start)),
            "end_date": str(jan(end)),
            "status": status,
        }
        for n, (start, end, status) in enumerate(loads)
    ]
    actual = run(
        "ledger_missing_ranges",
        "dte_lo range_start range_end n_days",
        ingestions=ledger,
    )
    assert actual == [(None, jan(1), jan(3), 3), (None, jan(6), jan(12), 7)]


def test_ledger_reconciliation(run):
    ledger = [
        {"id": n, "nrows": row_count} for n, row_count in enumerate([None, 2, 2, 0])
    ]
    quotes = [
        make_quote(ingestion_id=ingestion_id) for ingestion_id in (1, 1, 2, 3, 9, None)
    ]
    assert run(
        "ledger_reconciliation",
        "ingestion_id ledger_rows landed_rows finding",
        quotes,
        ingestions=ledger,
    ) == [
        (None, None, 1, "unrecorded"),
        (0, None, 0, "match"),
        (1, 2, 2, "match"),
        (2, 2, 1, "missing_rows"),
        (3, 0, 1, "extra_rows"),
        (9, None, 1, "unrecorded"),
    ]


def test_failed_requests(run):
    attempts = [
        ("A", None, None),
        ("A", "[]", None),
        ("B", "[{", None),
        ("B", "[]", "timed out"),
        ("C", "[1]", None),
    ]
    responses = [
        {"response_id": n, "symbol": symbol, "body": body, "fetch_error": error}
        for n, (symbol, body, error) in enumerate(attempts)
    ]
    actual = run(
        "failed_requests", "symbol n_attempts last_reason", quote_responses=responses
    )
    assert actual == [
        ("B", 2, "fetch_error: timed out"),
        ("C", 1, "not_an_array_of_objects"),
    ]


def test_universe_coverage(run):
    quotes = [make_quote(), make_quote(symbol=None)]
    bars = path(jan(2), {0: 0, 1: 0}, "Aaa")
    actual = run(
        "universe_coverage",
        "feed symbol listed n_rows",
        quotes,
        bars,
        watchlist=[{"symbol": " aaa"}, {}],
    )
    assert actual == [
        ("bars", "AAA", True, 2),
        ("options", "AAA", False, 1),
        ("options", "aaa", True, 0),
    ]


def test_bar_file_quality(run):
    bars = [
        bar(f"{jan(3)}T{time}", close)
        for time, close in (("09:29", 1), ("15:59", None), ("15:59:01", 0))
    ]
    bars += [
        bars[0] | {"ticker": None},
        bar(f"{jan(2)}T10:00", -1, source_file=bars[0]["source_file"]),
    ]
    assert run(
        "bar_file_quality",
        "n_rows n_placed n_late n_in_session n_bad_closes",
        bars=bars,
    ) == [(5, 4, 1, 3, 2)]
