"""Tests for option pairs and curves against hand-calculated results."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction

import pytest

from tests.builders import (
    make_call_put_pair,
    with_ingest_seq,
    make_quote,
    make_quotes_df,
    table,
    write_parquet,
)
from tests.odd_tables import write_empty_tables
from tests.support import assert_same_rows, run_reference_sql, values
from volmill import schemas
from volmill.operators import curves, screens, strikes, term_structure
from volmill.operators.pairs import PairThresholds, option_pairs, quote_outcomes
from volmill.operators.table_checks import (
    count_candidate_pair_violations,
    count_table_violations,
)
from volmill.sources.datasets import load


def make_three_strike_chain(spot=102.0):
    chain = [
        (90.0, 0.75, (0.30, 13, 13.25), (0.34, 1, 1.125)),
        (100.0, 0.50, (0.25, 5, 5.0625), (0.27, 3, 3.125)),
        (110.0, 0.25, (0.20, 1, 1), (0.24, 9, 9.25)),
    ]
    return [
        make_quote(
            price_strike=k,
            underlying_price=spot,
            call_put=side,
            delta=delta,
            iv=iv,
            bid=bid,
            ask=ask,
        )
        for k, call_delta, call, put in chain
        for side, delta, (iv, bid, ask) in (
            ("C", call_delta, call),
            ("P", call_delta - 1, put),
        )
    ]


def test_curve_matches_hand_calculated_values(spark):
    pairs = option_pairs(make_quotes_df(spark, make_three_strike_chain()))
    assert values(pairs, "k", "ivol_mid", "half_spread_norm", "x") == [
        pytest.approx((90, 0.33, 0.25, -0.125163143)),
        pytest.approx((100, 0.26, 0.125, -0.019802627)),
        pytest.approx((110, 0.21, None, 0.075507553)),
    ]
    headers = curves.curve_headers(curves.atm_vol(pairs), curves.smile_slope(pairs))
    assert values(headers, "s", "tau", "iv_atm", "slope") == [
        pytest.approx((102, 0.2, 0.25, -0.0292717), abs=1e-7)
    ]
    assert values(curves.reconstruct_smile(headers, [100]), "k", "iv") == [
        pytest.approx((102, 0.25))
    ]
    assert [
        curves.atm_panel(pairs, threshold).first().is_tight
        for threshold in (0.1874, 0.1875)
    ] == [False, True]


@pytest.mark.parametrize(
    ("spot", "iv_atm", "slope_is_null", "bracketed"),
    [
        (100.0, 0.26, [False], [0.26]),
        (85.0, 0.33, [False], []),
        (140.0, 0.21, [True], []),
        (160.0, 0.21, [], []),
    ],
)
def test_spot_at_strike_or_outside_strike_range(
    spark, spot, iv_atm, slope_is_null, bracketed
):
    pairs = option_pairs(make_quotes_df(spark, make_three_strike_chain(spot)))
    assert values(curves.headers_from_pairs(pairs), "iv_atm") == [pytest.approx(iv_atm)]
    assert [
        slope is None for slope in values(curves.smile_slope(pairs), "slope")
    ] == slope_is_null
    assert values(curves.atm_bracketed(pairs), "iv_atm") == pytest.approx(bracketed)


def test_each_quote_gets_first_matching_outcome(spark):
    cases = {
        "paired": make_call_put_pair(),
        "repeat": make_call_put_pair(iv=0.9),
        "incomplete": [make_quote(iv=math.nan, call_put="call"), make_quote(dte=None)],
        "null_key": [make_quote(price_strike=math.inf), make_quote(c_date=None)],
        "bad_side": [make_quote(call_put="C "), make_quote(call_put=None)],
        "lone_leg": [make_quote(stocks_id=2)],
        "vega": make_call_put_pair(stocks_id=3, put={"vega": 0.0}, iv=9.0),
        "ivol_mid": make_call_put_pair(stocks_id=4, iv=5.5),
        "moneyness": make_call_put_pair(stocks_id=5, underlying_price=0.0)
        + make_call_put_pair({"underlying_price": None}, stocks_id=6),
        "dte": make_call_put_pair(stocks_id=7, dte=0)
        + make_call_put_pair(stocks_id=8, dte=731),
    }
    quotes = make_quotes_df(spark, [row for rows in cases.values() for row in rows])
    outcomes = [
        outcome
        for _, outcome in values(quote_outcomes(quotes), "ingest_seq", "outcome")
    ]
    assert outcomes == [outcome for outcome, rows in cases.items() for _ in rows]
    assert values(option_pairs(quotes), "stocks_id", "ivol_mid") == [(1, 0.25)]
    assert values(option_pairs(quotes, PairThresholds(dte=(0, 731))), "stocks_id") == [
        1,
        7,
        8,
    ]


def test_pair_metrics_handle_edge_cases(spark):
    quotes = [
        *make_call_put_pair({"delta": -0.1, "dte": 30}, {"dte": 31}, stocks_id=1),
        *make_call_put_pair({"delta": 1.2, "ask": 4.0}, stocks_id=2, dte=730),
        *make_call_put_pair(
            {"delta": None, "bid": None, "call_put": "c"}, stocks_id=3, dte=1
        ),
    ]
    pairs = option_pairs(make_quotes_df(spark, quotes))
    assert values(
        pairs, "stocks_id", "delta_c01", "dte", "width_lo", "half_spread_norm"
    ) == [
        (1, 0.0, 30.5, 0.0625, 0.125),
        (2, 1.0, 730.0, -1.0, None),
        (3, 0.0, 1.0, 0.0625, 0.125),
    ]


def test_linear_smile_slope_is_recovered_under_extreme_weights(spark):
    quotes = []
    for strike, spread in ((125.0, 1e-9), (125.5, 3e3), (126.0, 1e4)):
        iv = 0.4 - 0.02 * 10 / math.sqrt(0.2) * math.log(strike / 102)
        quotes += make_call_put_pair(price_strike=strike, iv=iv, ask=5 + spread)
    slopes = curves.smile_slope(option_pairs(make_quotes_df(spark, quotes)))
    assert values(slopes, "slope") == [pytest.approx(-0.02, rel=1e-11)]


def test_slopes_match_exact_arithmetic_under_random_weights(spark):
    rng, rows, expected = random.Random(6), [], []
    for curve_id in range(2000):
        strikes = rng.sample(range(76, 134), rng.randint(2, 5))
        points = [
            (math.log(k / 100), rng.uniform(0.2, 0.3), 10 ** rng.uniform(-4, 3))
            for k in strikes
        ]
        rows += [
            {
                "stocks_id": curve_id,
                "tau": 1.0,
                "x": x,
                "ivol_mid": y,
                "half_spread_norm": h,
            }
            for x, y, h in points
        ]
        terms = [
            (10 * Fraction(x), Fraction(y), Fraction(1 / (h * h + 1e-6)))
            for x, y, h in points
        ]
        mean_x = sum(w * x for x, _, w in terms) / sum(w for *_, w in terms)
        expected.append(
            sum(w * (x - mean_x) * y for x, y, w in terms)
            / sum(w * (x - mean_x) ** 2 for x, _, w in terms)
        )
    slopes = dict(
        values(
            curves.smile_slope(table(spark, rows, schemas.PAIRS)), "stocks_id", "slope"
        )
    )
    assert list(slopes.values()) == pytest.approx(list(map(float, expected)), abs=1e-9)


def test_slope_is_accurate_for_nearly_equal_strikes_and_null_for_equal_strikes(spark):
    rows, expected = [], []
    for curve_id, gap in enumerate([1e-2, 1e-3, 1e-4, 1e-5, 1e-6, 1e-9, 0]):
        points = [
            (x, 0.4 - 0.2 * x)
            for x in (math.log(130 / 102), math.log((130 + gap) / 102))
        ]
        rows += [
            {
                "stocks_id": curve_id,
                "tau": 1.0,
                "x": x,
                "ivol_mid": y,
                "half_spread_norm": x,
            }
            for x, y in points
        ]
        (x0, y0), (x1, y1) = ((Fraction(10 * x), Fraction(y)) for x, y in points)
        expected.append(float((y1 - y0) / (x1 - x0)) if gap else None)
    slopes = dict(
        values(
            curves.smile_slope(table(spark, rows, schemas.PAIRS)), "stocks_id", "slope"
        )
    )
    assert list(slopes.values()) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("n_parts", [1, 16])
def test_large_curve_slope_is_accurate_regardless_of_partitioning(spark, n_parts):
    rng = random.Random(8)
    clustered_xs = (0.25 + rng.random() * 1e-9 for _ in range(3000))
    points = [
        (x, x + rng.random() * 1e-9, 10 ** rng.uniform(-4, 3)) for x in clustered_xs
    ]
    rows = [
        {"tau": 1.0, "x": x, "ivol_mid": y, "half_spread_norm": h} for x, y, h in points
    ]
    terms = [
        (Fraction(10 * x), Fraction(y), Fraction(1 / (h * h + 1e-6)))
        for x, y, h in points
    ]
    mean_x = sum(w * x for x, _, w in terms) / sum(w for *_, w in terms)
    expected = sum(w * (x - mean_x) * y for x, y, w in terms) / sum(
        w * (x - mean_x) ** 2 for x, _, w in terms
    )
    slopes = curves.smile_slope(table(spark, rows, schemas.PAIRS).repartition(n_parts))
    assert values(slopes, "slope") == [pytest.approx(float(expected), abs=1e-12)]


def test_headers_ignore_row_order_partitioning_and_duplicates(spark):
    unique = make_quotes_df(spark, make_three_strike_chain())
    shuffled = make_quotes_df(spark, make_three_strike_chain() * 50).repartition(7)
    assert_same_rows(
        curves.headers_from_pairs(option_pairs(shuffled)),
        curves.headers_from_pairs(option_pairs(unique)),
    )


@pytest.mark.parametrize(
    "name", ["rank_strikes", "strike_arbitrage_checks", "model_free_variance"]
)
def test_dense_strikes_are_ordered_within_and_across_ranges(spark, tmp_path, name):
    rng = random.Random(9)
    dense_quotes = [
        leg | {"ask": leg["bid"] + 0.01}
        for step in range(400)
        for leg in make_call_put_pair(
            price_strike=101.8 + step / 1000, bid=rng.uniform(4, 5)
        )
    ]
    folder = write_empty_tables(tmp_path)
    write_parquet(
        tmp_path / "option_quotes.parquet",
        with_ingest_seq(dense_quotes),
        schemas.DELIVERED_QUOTES,
    )
    assert_same_rows(
        getattr(strikes, name)(load(spark, folder, "option_quotes")),
        run_reference_sql(folder, name),
    )


def flat_term_structure(spark, days_to_expiry):
    day = date(2024, 1, 2)
    rows = [
        {
            "stocks_id": 1,
            "c_date": day,
            "expiration_date": day + timedelta(dte),
            "tau": dte / 365,
            "iv_atm": 0.3,
        }
        for dte in days_to_expiry
    ]
    return table(spark, rows, schemas.ATM)


def test_flat_term_structure_stays_flat(spark):
    atm = flat_term_structure(spark, [45, 60, 120])
    tenors = term_structure.constant_maturity_vol(atm)
    assert values(tenors, "tenor_days", "bracketed") == [
        (30, False),
        (60, True),
        (90, True),
        (180, False),
    ]
    assert values(tenors, "iv") == pytest.approx([0.3] * 4)
    assert values(term_structure.forward_vol(atm), "forward_vol") == pytest.approx(
        [0.3, 0.3]
    )


def test_front_maturities_returns_at_most_five_ranks(spark):
    for n_expiries, expected_ranks in ((7, [1, 2, 3, 4, 5]), (2, [1, 2])):
        atm = flat_term_structure(spark, range(1, n_expiries + 1))
        assert (
            values(term_structure.front_maturities(atm), "maturity_rank")
            == expected_ranks
        )


def test_iv_rank_excludes_observations_outside_rolling_window(spark):
    series = spark.range(300).selectExpr(
        "1L AS stocks_id",
        "date_add(DATE '2020-01-01', int(id) * 3) AS c_date",
        "IF(id = 0, 9D, id / 1000D) AS iv",
    )
    ranks = screens.implied_vol_rank(series).orderBy("c_date").collect()
    assert (ranks[0].n_obs, ranks[0].iv_rank, ranks[0].iv_percentile) == (1, None, 0.0)
    assert ranks[251].iv_rank < 0.1
    assert (ranks[252].n_obs, ranks[252].iv_rank, ranks[252].iv_percentile) == (
        252,
        1.0,
        251 / 252,
    )


def test_counts_rule_violations_in_invalid_table(spark):
    pairs = option_pairs(make_quotes_df(spark, make_three_strike_chain()))
    invalid = pairs.union(
        pairs.where("k = 90").selectExpr(
            *(f"0D AS {c}" if c == "dte" else c for c in pairs.columns)
        )
    )
    violations = dict(
        values(
            count_table_violations(invalid, schemas.STRIKE_KEY, PairThresholds()),
            "rule",
            "n_breaches",
        )
    )
    assert violations == {"key": 1, "vega": 0, "ivol_mid": 0, "moneyness": 0, "dte": 1}


def test_candidates_at_threshold_are_validated_like_materialized_pairs(spark):
    calls = [
        make_quote(iv=iv, delta=step / 97) for iv in (0.01, 5.0) for step in range(98)
    ]
    puts = [
        make_quote(call_put="P", iv=iv)
        for iv in (0.01, 5.0, math.nextafter(0.01, 0), math.nextafter(5, 9))
    ]
    expected = sum(
        not 0.01 <= c["iv"] * (1 - c["delta"]) + p["iv"] * c["delta"] <= 5
        for c in calls
        for p in puts
    )
    violations = dict(
        values(
            count_candidate_pair_violations(make_quotes_df(spark, calls + puts)),
            "rule",
            "n_breaches",
        )
    )
    assert violations["ivol_mid"] == expected


def test_counts_ten_billion_candidate_pairs_without_materializing_them(spark):
    template = make_quotes_df(spark, [make_quote()]).drop(
        "ingest_seq", "call_put", "iv"
    )
    quotes = template.selectExpr(
        "*", "explode(sequence(0L, 199999L)) AS ingest_seq"
    ).selectExpr(
        "*",
        "IF(ingest_seq % 2 = 0, 'C', 'P') AS call_put",
        "IF(ingest_seq = 0, 99, 0.2 + ingest_seq / 1e6) AS iv",
    )
    violations = count_candidate_pair_violations(quotes.repartition(8)).where(
        "n_breaches > 0"
    )
    assert values(violations, "rule", "n_rows", "n_breaches") == [
        ("ivol_mid", 10**10, 10**5),
        ("key", 10**10, 10**10 - 1),
    ]
