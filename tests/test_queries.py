"""Tests for every built-in query on typical, edge-case and empty tables.

Results are compared with reference SQL where available, otherwise with brute-force implementations or error bounds.
"""

import functools
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import (
    black_scholes_price,
    garch_loglik,
    huber_loss,
    min_huber_loss,
    total_variance,
)
from tests.support import assert_same_rows, open_tables, run_reference_sql
from volmill.queries import all_queries, sql_files

QUERIES = all_queries()
SQL_QUERY_NAMES = [name for name in QUERIES if name in sql_files()]
CURVE_KEY = ["stocks_id", "c_date", "expiration_date"]


class QueryRunner:
    """Run queries against one directory of input tables. Results are cached and can be prefetched."""

    def __init__(self, spark, folder, pool):
        self.folder = folder
        self.start = functools.cache(
            lambda name: pool.submit(lambda: QUERIES[name](spark, folder).toArrow())
        )

    def arrow(self, name):
        return self.start(name).result()

    def query(self, name):
        return self.arrow(name).to_pandas()

    def stated(self, name):
        return run_reference_sql(self.folder, name).to_pandas()

    def select(self, sql):
        with open_tables(self.folder) as database:
            return database.sql(sql).to_arrow_table().to_pandas()


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def tables(request, spark):
    pool = ThreadPoolExecutor(4)
    runner = QueryRunner(spark, request.getfixturevalue(request.param), pool)
    for name in QUERIES:
        if any(name in test.name for test in request.session.items):
            runner.start(name)
    yield runner
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_result_matches_reference_sql(tables, name):
    assert_same_rows(tables.arrow(name), run_reference_sql(tables.folder, name))


def test_load_coverage_is_sorted_by_count_descending(tables):
    assert tables.query("load_coverage").n.is_monotonic_decreasing


def test_append_load_ledger(tables):
    result = tables.query("append_load_ledger").set_index("symbol")
    symbols = tables.stated("load_universe").query("feed == 'options'").symbol
    row_counts = tables.stated("ingest_quotes").symbol.value_counts()
    assert result.index.is_unique and result.nrows.to_dict() == {
        symbol: row_counts.get(symbol, 0) for symbol in symbols
    }
    assert (result.status == np.where(result.nrows > 0, "OK", "SKIP")).all()
    assert ((result.bytes > 0) == (result.nrows > 0)).all()
    assert pd.concat(
        [result.id, tables.select("SELECT id FROM ingestions").id]
    ).is_unique
    assert result.notna().all(axis=None)
    request = result[
        ["start_date", "end_date", "dte_lo", "dte_hi", "abs_lo", "abs_hi", "params"]
    ]
    assert set(request.itertuples(index=False)) <= {
        ("2025-01-01", "2025-03-27", 0, 30, 0.2, 0.5, "{}")
    }


def assert_quantiles(estimates, sample, probabilities, rank_error):
    sorted_sample, n = np.sort(sample), len(sample)
    assert list(estimates) == sorted(estimates)
    for estimate, p in zip(estimates, probabilities, strict=True):
        min_rank = np.searchsorted(sorted_sample, estimate) + 1
        max_rank = np.searchsorted(sorted_sample, estimate, side="right")
        assert (
            min_rank <= max_rank
            and max_rank >= math.floor((p - rank_error) * n)
            and min_rank <= math.ceil((p + rank_error) * n)
        )


def test_approx_spread_quantiles(tables):
    pairs = tables.stated("option_pairs").dropna(subset="half_spread_norm")
    result = tables.query("approx_spread_quantiles")
    assert len(result) == pairs.stocks_id.nunique() + bool(len(pairs))
    for stocks_id, n, *estimates in result.itertuples(index=False):
        sample = (
            pairs if pd.isna(stocks_id) else pairs[pairs.stocks_id == stocks_id]
        ).half_spread_norm
        assert n == len(sample)
        assert_quantiles(estimates, sample, (0.1, 0.5, 0.9, 0.99), 0.005)


def test_approx_return_quantiles(tables):
    groups = (
        tables.query("bucket_returns").dropna(subset="r").groupby(["trade_date", "k"]).r
    )
    result = tables.query("approx_return_quantiles")
    assert len(result) == len(groups)
    for day, k, n, *estimates in result.itertuples(index=False):
        assert n == len(groups.get_group((day, k)))
        assert_quantiles(
            estimates, groups.get_group((day, k)), (0.01, 0.05, 0.5, 0.95, 0.99), 0.001
        )


def test_approx_contract_counts(tables):
    exact = tables.select(
        """SELECT stocks_id, CAST(date_trunc('month', c_date) AS DATE) AS month_start,
                  count(*) AS n, count(DISTINCT option_symbol) AS truth
           FROM option_quotes
           WHERE stocks_id IS NOT NULL AND c_date IS NOT NULL AND option_symbol IS NOT NULL
           GROUP BY CUBE (stocks_id, month_start) HAVING n > 0"""
    )
    joined = tables.query("approx_contract_counts").merge(
        exact, how="outer", validate="one_to_one"
    )
    assert (joined.n_quotes == joined.n).all()
    assert (
        (joined.n_contracts - joined.truth).abs() <= np.maximum(0.05 * joined.truth, 2)
    ).all()


def test_approx_correlated_peers(tables):
    returns = tables.stated("bucket_returns").query("k == 30 and (r > 0 or r < 0)")
    vectors = returns.pivot(index="symbol", columns="t_bucket", values="r").fillna(0)
    normalized = vectors.to_numpy(float) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    similarities = pd.DataFrame(normalized @ normalized.T, vectors.index, vectors.index)
    result = tables.query("approx_correlated_peers").sort_values("peer_rank")
    assert set(result.symbol) == set(similarities.index)
    for symbol, peers in result.groupby("symbol"):
        candidates = similarities[symbol].drop(symbol)
        assert (
            list(peers.peer_rank) == list(range(1, len(peers) + 1))
            and peers.peer.is_unique
        )
        np.testing.assert_allclose(
            peers.correlation, candidates[peers.peer], atol=1e-12
        )
        np.testing.assert_allclose(
            peers.correlation, candidates.nlargest(5), atol=1e-12
        )


def live_options(tables):
    quotes = tables.stated("dedup_quotes")
    options = quotes[quotes.call_put.isin(["C", "c", "P", "p"]) & (quotes.dte >= 1)]
    return options.query("0 < price_strike < inf and 0 < underlying_price < inf")


def test_mark_options_to_curve(tables):
    legs = (
        tables.stated("option_legs")
        .drop(columns="s")
        .merge(tables.stated("curve_headers").dropna())
        .query("k > 0")
    )
    near_atm = legs[np.abs(np.log(legs.k / legs.s)) <= 0.3]
    result = tables.query("mark_options_to_curve")
    marked = near_atm.merge(result, on=[*CURVE_KEY, "k", "side"])
    assert len(marked) == len(near_atm) == len(result)
    for row in marked.itertuples():
        vol = min(
            max(
                row.iv_atm
                + row.slope * 10 / math.sqrt(row.tau) * math.log(row.k / row.s),
                0.01,
            ),
            5,
        )
        step, terms = row.s * vol * math.sqrt(row.tau) / 1000, (
            row.k,
            row.tau,
            row.side == "c",
        )
        down, price, up = (
            black_scholes_price(vol, row.s + shift, *terms)
            for shift in (-step, 0, step)
        )
        vega = (
            black_scholes_price(vol + 1e-6, row.s, *terms)
            - black_scholes_price(vol - 1e-6, row.s, *terms)
        ) / 2e-4
        edge = (
            price - min(max(price, row.bid), row.ask)
            if 0 < row.bid <= row.ask
            else math.nan
        )
        expected = (
            vol,
            price,
            (up - down) / (2 * step),
            (up - 2 * price + down) / step**2,
            vega,
            edge,
        )
        assert row[-6:] == pytest.approx(expected, rel=1e-5, abs=1e-6, nan_ok=True)


def test_solve_implied_vol(tables):
    priced = live_options(tables).query("0 < bid <= ask < inf")
    result = tables.query("solve_implied_vol")
    assert sorted(result.ingest_seq) == sorted(priced.ingest_seq)
    for row in priced.merge(result).itertuples():
        terms = (
            row.underlying_price,
            row.price_strike,
            row.dte / 365,
            row.call_put in "Cc",
        )
        assert row.mid == (row.bid + row.ask) / 2
        assert (
            row.vendor_iv == row.iv
            if math.isfinite(row.iv)
            else math.isnan(row.vendor_iv)
        )
        if math.isnan(row.solved_iv):
            assert (
                not black_scholes_price(0.01, *terms)
                <= row.mid
                <= black_scholes_price(5, *terms)
            )
        else:
            assert 0.01 <= row.solved_iv <= 5
            assert (
                abs(black_scholes_price(row.solved_iv, *terms) - row.mid)
                <= 1e-9 * row.underlying_price
            )


def test_impute_missing_iv(tables):
    options = live_options(tables).dropna(subset=CURVE_KEY)
    has_valid_iv = options.iv.between(0.01, 5)
    training = options[has_valid_iv & (options.ingest_seq % 10 != 0)]
    result = tables.query("impute_missing_iv")
    assert sorted(result.ingest_seq) == sorted(options.drop(training.index).ingest_seq)
    missing = result.query("role == 'missing'")
    assert (
        set(missing.ingest_seq) == set(options[~has_valid_iv].ingest_seq)
        and missing.actual_iv.isna().all()
    )
    assert result.predicted_iv.between(0.01, 5).all()
    holdout = result.query("role == 'holdout'").merge(options)
    assert (holdout.actual_iv == holdout.iv).all()
    baseline = holdout.stocks_id.map(training.groupby("stocks_id").iv.mean()).fillna(
        training.iv.mean()
    )
    assert (holdout.predicted_iv - holdout.iv).abs().sum() <= 0.8 * (
        baseline - holdout.iv
    ).abs().sum()


def test_robust_smile_slope(tables):
    smiles = {
        curve: points[["x_scaled", "y", "weight"]].to_numpy().T
        for curve, points in tables.stated("smile_points").groupby(CURVE_KEY)
        if len(points) >= 3 and points.x_scaled.nunique() > 1
    }
    result = tables.query("robust_smile_slope").set_index(CURVE_KEY)
    assert sorted(result.index) == sorted(smiles)
    for curve, n_points, intercept, slope, loss in result.itertuples():
        assert n_points == smiles[curve].shape[1]
        assert loss == pytest.approx(
            huber_loss(intercept, slope, *smiles[curve]), rel=1e-9, abs=1e-15
        )
        assert loss <= min_huber_loss(*smiles[curve]) * 1.0001 + 1e-15


def test_arbitrage_free_surface(tables):
    result = tables.query("arbitrage_free_surface").sort_values(CURVE_KEY)
    pairs = tables.stated("option_pairs").query("expiration_date > c_date")
    assert (
        result.set_index(CURVE_KEY).n_points.to_dict()
        == pairs.groupby(CURVE_KEY).size().to_dict()
    )

    m = np.linspace(-3, 3, 1201)
    w = total_variance(
        m, *(result[[name]].to_numpy() for name in ("theta", "rho", "eta"))
    )
    same_surface = result.duplicated(["stocks_id", "c_date"]).to_numpy()[1:]
    assert (np.diff(w, axis=0)[same_surface] >= -1e-14).all()

    # Durrleman's condition: the implied density has the same sign as this expression.
    slope = np.gradient(w, m, axis=1)
    density = (
        (1 - m * slope / (2 * w)) ** 2
        - slope**2 / 4 * (1 / w + 1 / 4)
        + np.gradient(slope, m, axis=1) / 2
    )
    assert (density >= -1e-9).all()
    assert (result.rmse < 0.02).sum() >= len(result) / 2


def test_quote_anomaly_scores(tables):
    result = tables.query("quote_anomaly_scores")
    assert (
        len(result) == 2 * len(tables.stated("option_pairs"))
        and result.ingest_seq.is_unique
    )
    assert np.isfinite(result.score).all()
    assert (result.score == result.filter(like="z_").abs().max(axis=1)).all()
    assert ((result.score > 6) == result.is_anomaly).all()
    assert result.is_anomaly.sum() <= 0.1 * len(result)


def test_garch_fit(tables):
    closes = tables.stated("daily_closes").sort_values("trade_date")
    log_returns = {
        symbol: np.diff(np.log(group.close))
        for symbol, group in closes.groupby("symbol")
    }
    result = tables.query("garch_fit")
    assert sorted(result.symbol) == [
        symbol for symbol, r in log_returns.items() if len(r) >= 30 and r.any()
    ]
    for row in result.itertuples():
        r = log_returns[row.symbol]
        assert (row.n_ret, row.long_run_var) == pytest.approx((len(r), np.mean(r * r)))
        assert row.alpha >= 0 and row.beta >= 0 and row.alpha + row.beta <= 0.999
        assert (row.loglik, row.next_var) == pytest.approx(
            garch_loglik(r, row.alpha, row.beta)
        )
        assert (
            row.loglik
            >= max(
                garch_loglik(r, a / 20, b / 20)[0]
                for a in range(20)
                for b in range(20 - a)
            )
            - 1e-6
        )


def test_har_vol_forecast(tables):
    daily_vols = (
        tables.stated("rolling_realized_vol").sort_values("trade_date").assign(one=1.0)
    )
    daily_vols[["target_date", "target"]] = daily_vols.groupby("symbol")[
        ["trade_date", "vol_1"]
    ].shift(-1)
    examples = daily_vols.dropna()
    features = ["one", "vol_1", "vol_5", "vol_21"]
    is_train = examples.target_date.astype(str) < "2025-03-01"
    weights = np.linalg.lstsq(examples[is_train][features], examples[is_train].target)[
        0
    ]
    joined = examples[~is_train].merge(
        tables.query("har_vol_forecast"), how="outer", validate="one_to_one"
    )
    np.testing.assert_allclose(joined.actual, joined.target, rtol=1e-9, equal_nan=False)
    np.testing.assert_allclose(
        joined.forecast, joined[features] @ weights, atol=1e-9, equal_nan=False
    )


def log_vols(tables):
    vols = tables.stated("constant_maturity_vol")
    wide = vols.pivot(index=["stocks_id", "c_date"], columns="tenor_days", values="iv")
    return np.log(wide.reindex(columns=[30, 60, 90, 180]))


def test_term_structure_factors(tables):
    levels = log_vols(tables)
    diffs = (
        levels.assign(day=[day.toordinal() for _, day in levels.index])
        .groupby("stocks_id")
        .diff()
    )
    changes = diffs[diffs.day <= 7].drop(columns="day")
    result = tables.query("term_structure_factors").sort_values(
        ["component", "tenor_days"]
    )
    assert (
        len(result) == (16 if len(changes) else 0)
        and (result.n_obs == len(changes)).all()
    )
    assert result.explained_share.is_monotonic_decreasing
    for _, component in result.groupby("component"):
        covariance = np.cov(changes.T)
        vector = component.loading.to_numpy()
        eigenvalue = component.explained_share.iloc[0] * np.trace(covariance)
        np.testing.assert_allclose(covariance @ vector, eigenvalue * vector, atol=1e-12)
        assert (
            np.linalg.norm(vector) == pytest.approx(1)
            and vector.max() == np.abs(vector).max()
        )


def test_vol_regime_clusters(tables):
    levels = log_vols(tables)
    result = tables.query("vol_regime_clusters").sort_values(
        ["stocks_id", "c_date"], ignore_index=True
    )
    np.testing.assert_allclose(result.level, levels[30], atol=1e-12)
    np.testing.assert_allclose(result.term_slope, levels[90] - levels[30], atol=1e-12)
    if result.empty:
        return
    points = result[["level", "term_slope"]] / result[["level", "term_slope"]].std(
        ddof=0
    )
    centroids = points.groupby(result.regime).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.level.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, np.newaxis] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) + 1 == result.regime).mean() >= 0.99

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(result.regime) <= compute_inertia(
        pd.qcut(result.level, 4, labels=False)
    )
