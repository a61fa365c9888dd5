"""Queries that fit models to option quotes and minute bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from volmill.models import (
    anomalies,
    factors,
    garch,
    implied_vol,
    peers,
    robust_smile,
    surface,
)
from volmill.operators.bars import bucket_returns, daily_closes, normalize_bars
from volmill.operators.curves import atm_vol
from volmill.operators.pairs import option_pairs
from volmill.plans import training
from volmill.queries.quotes import dedup_quotes
from volmill.queries.realized import rolling_realized_vol
from volmill.sources.datasets import load
from volmill.sources.scratch import materialize
from volmill.sources.warehouse import Warehouse


def _build_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return option_pairs(load(spark, data_dir, "option_quotes"))


def _load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_bars(load(spark, data_dir, "minute_bars"))


def solve_implied_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for Black-Scholes implied volatility from each option's mid price, alongside the vendor's value."""
    return implied_vol.solve_implied_vol(dedup_quotes(spark, data_dir))


def robust_smile_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each smile with robust linear regression to limit the influence of outlier quotes."""
    return robust_smile.robust_smile_slope(
        materialize(_build_pairs(spark, data_dir))
    ).drop("converged")


def arbitrage_free_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate a surface free of butterfly and calendar arbitrage per underlying and day, with one row per expiry."""
    return surface.calibrate_surfaces(_build_pairs(spark, data_dir))


def term_structure_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the principal components, such as level and slope, of daily term structure changes."""
    return factors.term_structure_factors(atm_vol(_build_pairs(spark, data_dir)))


def vol_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster underlying-days into four regimes by volatility level and term structure slope."""
    return training.cluster_regimes(
        Warehouse.temporary(spark), atm_vol(_build_pairs(spark, data_dir))
    )


def impute_missing_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict implied volatility for quotes that are missing it, and for a holdout set to validate the model."""
    return training.impute_quotes(
        Warehouse.temporary(spark), dedup_quotes(spark, data_dir)
    )


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores across strikes, expiries and days for quotes that pass the quality filters."""
    return anomalies.quote_anomaly_scores(load(spark, data_dir, "option_quotes"))


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each symbol's daily returns and forecast next-day variance."""
    return garch.garch_fit(daily_closes(_load_bars(spark, data_dir)))


def har_vol_forecast(
    spark: SparkSession, data_dir: str, forecast_start: date = date(2025, 3, 1)
) -> DataFrame:
    """Forecast next-day realized volatility with a HAR model trained on the days before ``forecast_start``."""
    rolling_vol = rolling_realized_vol(spark, data_dir)
    return training.forecast_realized_vol(
        Warehouse.temporary(spark), rolling_vol, forecast_start
    )


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's five most correlated peers from 30-minute returns."""
    return peers.correlated_peers(bucket_returns(_load_bars(spark, data_dir), [30]))
