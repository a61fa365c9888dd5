"""Tests for the models on synthetic market data with known ground truth and on degenerate input."""

import logging
import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    black_scholes_price,
    garch_loglik,
    huber_loss,
    min_huber_loss,
    total_variance,
)
from tests.builders import (
    make_call_put_pair,
    with_ingest_seq,
    make_quote,
    make_quotes_df,
)
from tests.support import assert_same_rows, values
from volmill.functions.black_scholes import normal_cdf
from volmill.models import (
    anomalies,
    garch,
    har,
    imputation,
    peers,
    regimes,
    robust_smile,
    split_fit,
    surface,
)
from volmill.operators.pairs import option_pairs
from volmill.plans import training
from volmill.schemas import DOUBLE, columns
from volmill.sources.scratch import ScratchSpace, materialize
from volmill.sources.values import create_local_dataframe


def make_ssvi_quotes(n_underlyings, n_days, noise=0.0):
    """Generate quotes priced from one SSVI surface per underlying, with rho -0.4 and eta 0.9."""
    rng, rows = np.random.default_rng(3), []
    for stocks_id, day, expiry_idx, strike_idx, side in np.ndindex(
        n_underlyings, n_days, 3, 7, 2
    ):
        quote_date = date(2024, 1, 2) + timedelta(day)
        expiry = date(2024, 2, 16) + timedelta(91 * expiry_idx)
        years = (expiry - quote_date).days / 365
        strike = 88.0 + 4 * strike_idx
        variance = total_variance(
            math.log(strike / 100) - 0.04 * years,
            (0.2 + stocks_id / 20) ** 2 * years,
            -0.4,
            0.9,
        )
        iv = math.sqrt(variance / years) + rng.normal(0, noise)
        price = black_scholes_price(iv, 100, strike, years, not side)
        curve = {
            "stocks_id": stocks_id,
            "c_date": quote_date,
            "expiration_date": expiry,
            "dte": (expiry - quote_date).days,
        }
        prices = {"bid": price - 0.005, "ask": price + 0.005, "underlying_price": 100.0}
        rows.append(
            make_quote(
                price_strike=strike, call_put="CP"[side], iv=iv, **curve, **prices
            )
        )
    return with_ingest_seq(rows)


def test_normal_cdf_is_accurate_to_double_precision():
    x = np.linspace(-45, 45, 9001)
    np.testing.assert_allclose(
        normal_cdf(x),
        [math.erfc(-value / math.sqrt(2)) / 2 for value in x],
        rtol=0,
        atol=1e-15,
    )


def test_calibration_recovers_known_surface_despite_outlier(spark):
    quotes = make_ssvi_quotes(2, 1)
    quotes[-3]["iv"] = 3.0
    fitted = materialize(
        surface.calibrate_surfaces(option_pairs(make_quotes_df(spark, quotes)))
    )
    clean_fit, outlier_fit = (
        values(fitted.where(f"stocks_id = {n}"), "iv_forward", "rho", "eta")
        for n in (0, 1)
    )
    assert clean_fit == [pytest.approx((0.2, -0.4, 0.9), abs=0.001)] * 3
    assert [row[0] for row in outlier_fit] == pytest.approx([0.25] * 3, abs=0.003)

    pairs = option_pairs(make_quotes_df(spark, make_ssvi_quotes(1, 1))).drop("tau")
    errors = pairs.join(fitted, ["stocks_id", "c_date", "expiration_date"]).select(
        F.max(F.abs(surface.surface_vol("x") - F.col("ivol_mid")))
    )
    assert errors.first()[0] < 1e-4


def dense_noisy_pairs(spark):
    rng, quotes = np.random.default_rng(4), []
    for strike in np.linspace(85, 115, 1500):
        iv = math.sqrt(
            total_variance(math.log(strike / 102) - 0.008, 0.008, -0.4, 0.9) / 0.2
        )
        quotes += make_call_put_pair(
            price_strike=strike,
            iv=iv + rng.normal(0, 0.004) + rng.choice([0] * 19 + [0.5]),
        )
    return materialize(option_pairs(make_quotes_df(spark, quotes)))


@pytest.mark.parametrize("part_size", [50_000, 400])
def test_fit_and_rmse_use_every_strike_of_dense_curve(spark, part_size):
    pairs = dense_noisy_pairs(spark)
    fitted = surface.calibrate_surfaces(pairs, part_size=part_size)
    error = surface.surface_vol("x") - F.col("ivol_mid")
    rmse = (
        pairs.drop("tau")
        .join(fitted, "stocks_id")
        .select(F.sqrt(F.avg(error * error)))
        .first()[0]
    )
    (row,) = fitted.collect()
    assert (row.n_points, row.converged, row.rmse) == (
        1500,
        True,
        pytest.approx(rmse, rel=1e-9),
    )
    assert row.iv_forward == pytest.approx(0.2, abs=0.001)


def test_unconverged_fit_is_flagged_and_logged(spark, monkeypatch, caplog):
    monkeypatch.setattr(split_fit, "MAX_PASSES", 1)
    assert values(
        surface.calibrate_surfaces(dense_noisy_pairs(spark), part_size=10), "converged"
    ) == [False]
    assert "not converged" in caplog.text


def test_calibration_removes_calendar_arbitrage(spark):
    quotes = make_call_put_pair(iv=0.9) + make_call_put_pair(
        iv=0.1, expiration_date=date(2024, 4, 19), dte=108
    )
    near, far = (
        surface.calibrate_surfaces(option_pairs(make_quotes_df(spark, quotes)))
        .orderBy("tau")
        .collect()
    )
    assert near.theta <= far.theta


def test_huber_fit_minimizes_loss_with_extreme_weights_and_outliers():
    rng = np.random.default_rng(5)
    curve_ids = np.repeat(np.arange(300), rng.integers(3, 12, 300))
    x = rng.uniform(-20, 20, len(curve_ids))
    weight = 10 ** rng.uniform(-4, 6, len(curve_ids))
    y = (
        0.01 * x
        + rng.standard_cauchy(len(curve_ids)) * rng.choice([0.002, 0.3], 300)[curve_ids]
    )
    lines = robust_smile.fit_huber_lines(
        robust_smile.Points(curve_ids, x, y, weight), 0.01
    )
    for curve_id, line in enumerate(lines.T):
        points = (
            x[curve_ids == curve_id],
            y[curve_ids == curve_id],
            weight[curve_ids == curve_id],
        )
        assert huber_loss(*line, *points) <= min_huber_loss(*points) * 1.0001 + 1e-15


def test_distributed_smile_fit_matches_single_task_fit(spark):
    rng = np.random.default_rng(8)
    quotes = make_call_put_pair(stocks_id=2, price_strike=95.0)
    quotes += make_call_put_pair(stocks_id=2, iv=0.3) + make_call_put_pair(
        stocks_id=2, price_strike=105.0
    )
    for strike in np.linspace(80, 130, 200):
        iv = 0.6 - strike / 400 + rng.normal(0, 0.005) + rng.choice([0, 0, 0, 0.5])
        quotes += make_call_put_pair(
            price_strike=strike, iv=iv, ask=5 + rng.uniform(0.01, 0.2)
        )
    pairs = materialize(option_pairs(make_quotes_df(spark, quotes)))
    single_task, distributed = (
        robust_smile.robust_smile_slope(pairs, part_size=size).toArrow()
        for size in (200, 50)
    )
    assert_same_rows(distributed, single_task, atol=1e-6)
    assert_same_rows(
        distributed.select(["stocks_id", "loss"]),
        single_task.select(["stocks_id", "loss"]),
        atol=1e-11,
    )
    assert all(distributed["converged"].to_pylist())


def test_garch_recovers_parameters_from_long_series():
    rng, fits = np.random.default_rng(1), []
    for _ in range(12):
        variance, returns = 1e-4, np.empty(8000)
        for day in range(len(returns)):
            returns[day] = rng.normal(0, math.sqrt(variance))
            variance = 1e-4 * 0.05 + 0.12 * returns[day] ** 2 + 0.83 * variance
        alpha, beta, loglik, _ = garch.fit_series(returns)
        assert loglik >= garch_loglik(returns, 0.12, 0.83)[0]
        fits.append((alpha, beta))
    assert np.mean(fits, axis=0) == pytest.approx((0.12, 0.83), abs=0.01)


def test_har_fit_has_no_coefficients_for_collinear_features(spark):
    examples = spark.range(50).selectExpr(
        "id / 7 AS vol_1",
        "sin(id) AS vol_5",
        "id / 7 + sin(id) AS vol_21",
        "id AS actual",
    )
    assert har.fit_har(examples).coefficients is None
    independent = examples.withColumn("vol_21", F.expr("cos(actual)"))
    assert har.fit_har(independent).coefficients == pytest.approx(
        (0, 7, 0, 0), abs=1e-9
    )


@pytest.mark.parametrize(
    ("points", "n_regimes"),
    [
        ([(0.1, 0.2)] * 5, 1),
        ([(0.1, 0.2), (0.1, 0.7), (0.3, 0.2)] * 4, 3),
        ([(0.1, float(n)) for n in range(20)], 4),
        ([(0.0, 0.0)] * 500 + [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)], 4),
    ],
)
def test_degenerate_features_populate_every_possible_regime(spark, points, n_regimes):
    features = create_local_dataframe(
        spark, points, columns(level=DOUBLE, term_slope=DOUBLE)
    )
    assigned = regimes.fit_regimes(features).assign(features)
    means = assigned.groupBy("regime").agg(F.round(F.avg("level"), 9).alias("level"))
    regime_ids, levels = zip(*values(means, "regime", "level"), strict=True)
    assert regime_ids == tuple(range(1, n_regimes + 1)) and list(levels) == sorted(
        levels
    )


def test_holdout_volatilities_do_not_leak_into_imputation(spark, warehouse):
    quotes = make_ssvi_quotes(3, 4, noise=0.002)
    expected = training.impute_quotes(warehouse, make_quotes_df(spark, quotes))
    report = spark.read.parquet(warehouse.path("reports", "imputation")).first()
    assert (
        report.n_holdout == len(quotes) // 10
        and report.model_error < report.baseline_error / 10
    )
    corrupted = [
        row | {"iv": 4.0} if row["ingest_seq"] % 10 == 0 else row for row in quotes
    ]
    predicted = imputation.impute_missing_iv(make_quotes_df(spark, corrupted)).select(
        "ingest_seq", "predicted_iv"
    )
    assert_same_rows(predicted, expected.select("ingest_seq", "predicted_iv"))


def test_imputation_works_without_any_prices(spark):
    unpriced = [row | {"bid": None} for row in make_ssvi_quotes(3, 4, noise=0.002)]
    report = imputation.holdout_errors(
        imputation.impute_missing_iv(make_quotes_df(spark, unpriced))
    ).first()
    assert report.model_error < report.baseline_error / 2


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    quotes = pd.DataFrame(make_ssvi_quotes(6, 15, noise=0.001))
    day_mask = quotes.c_date == date(2024, 1, 9)
    expiry_mask = quotes.expiration_date == date(2024, 5, 17)
    call_mask = (
        day_mask & expiry_mask & (quotes.price_strike == 96) & (quotes.call_put == "C")
    )
    injected = {
        "strike": (call_mask & (quotes.stocks_id == 0), ["iv"]),
        "expiry": (day_mask & expiry_mask & (quotes.stocks_id == 1), ["iv"]),
        "day": (day_mask & (quotes.stocks_id == 2), ["iv"]),
        "price": (call_mask & (quotes.stocks_id == 3), ["bid", "ask"]),
        "spot": (call_mask & (quotes.stocks_id == 4), ["underlying_price"]),
    }
    for mask, column_names in injected.values():
        quotes.loc[mask, column_names] *= 1.4
    scores = anomalies.quote_anomaly_scores(
        make_quotes_df(spark, quotes.to_dict("records"))
    )
    flagged = dict(values(scores.where("is_anomaly"), "ingest_seq", "reason"))
    expected = {
        seq: reason
        for reason, (mask, _) in injected.items()
        for seq in quotes.ingest_seq[mask]
    }
    assert expected.items() <= flagged.items()
    # A bad price or spot may also flag the other leg of its pair, but no other quote.
    assert len(flagged) <= len(expected) + 2


def make_returns_df(spark, matrix):
    symbol, bucket_idx = np.indices(matrix.shape).reshape(2, -1)
    days = (bucket_idx // 14).astype("datetime64[D]")
    data = {
        "symbol": symbol.astype(str),
        "trade_date": days,
        "bucket_ms": bucket_idx % 14 * 1_800_000,
        "r": matrix.ravel(),
    }
    return spark.createDataFrame(pa.table(data))


def peer_precision(result, matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = normalized @ normalized.T - 9 * np.eye(len(normalized))
    symbol = result.symbol.astype(int)
    peer = result.peer.astype(int)
    assert len(result) == len(set(zip(symbol, peer, strict=True))) == 5 * len(matrix)
    np.testing.assert_allclose(
        result.correlation, similarities[symbol, peer], atol=1e-12
    )
    return (result.correlation >= np.sort(similarities)[symbol, -5] - 0.02).mean()


def test_peer_search_probes_few_blocks_for_clustered_returns(spark, caplog):
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=200)
        + rng.normal(size=(60, 200)).repeat(35, axis=0)
        + rng.normal(size=(2100, 200))
    )
    # A third of all symbols are duplicates of one series.
    matrix = np.vstack([matrix, np.tile(matrix[0], (1050, 1))])
    with caplog.at_level(logging.INFO, "volmill"):
        result = peers.correlated_peers(
            make_returns_df(spark, matrix), block_size=64, n_visits=4
        ).toPandas()
    assert peer_precision(result, matrix) >= 0.9
    assert 1 <= len(caplog.messages) <= 2


def test_peer_search_expands_for_uncorrelated_returns(spark, monkeypatch):
    monkeypatch.setattr(peers, "VISITORS_PER_TASK", 50)
    matrix = np.random.default_rng(4).normal(size=(200, 60))
    result = peers.correlated_peers(
        make_returns_df(spark, matrix), block_size=16, n_visits=2
    ).toPandas()
    assert peer_precision(result, matrix) >= 0.9


def test_precision_audit_detects_inaccurate_sketches(spark, monkeypatch):
    # Deliberately degrade the sketches by building them from only the first two returns of each month.
    original_sketches = peers._sketches
    first_two = F.slice("returns", 1, 2)
    monkeypatch.setattr(
        peers,
        "_sketches",
        lambda monthly_df: original_sketches(
            monthly_df.withColumn("returns", first_two)
        ),
    )
    matrix = np.random.default_rng(5).normal(size=(150, 60))
    assert (
        peer_precision(
            peers.correlated_peers(make_returns_df(spark, matrix)).toPandas(), matrix
        )
        >= 0.9
    )


def test_audit_correlations_are_exact_even_without_overlapping_months(
    spark, monkeypatch
):
    monkeypatch.setattr(peers, "VISITORS_PER_TASK", 1)
    observations = [
        ("A", 1, 3.0),
        ("A", 2, 4.0),
        ("B", 1, -2.0),
        ("C", 2, 1.0),
        ("D", 3, 1.0),
    ]
    rows = [(symbol, date(2024, month, 5), 0, r) for symbol, month, r in observations]
    returns = spark.createDataFrame(
        rows, "symbol string, trade_date date, bucket_ms int, r double"
    )
    with ScratchSpace(spark) as scratch:
        exact = peers._sample_correlations(
            peers._monthly_return_vectors(returns, scratch), ["A", "B"], 4
        ).collect()
    expected = {"AB": -0.6, "AC": 0.8, "AD": 0, "BA": -0.6, "BC": 0, "BD": 0}
    assert {
        symbol + peer: correlation for symbol, peer, correlation in exact
    } == pytest.approx(expected)
