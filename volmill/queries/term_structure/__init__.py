"""Queries for implied volatility term structure, time series and comparisons with realized volatility."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from volmill.operators import cross_feed, screens, signals, term_structure
from volmill.operators.bars import normalize_bars
from volmill.operators.curves import atm_vol
from volmill.operators.pairs import option_pairs
from volmill.operators.realized import daily_variance, rolling_realized_vol
from volmill.operators.tickers import daily_tickers
from volmill.operators.universe import symbol_universe
from volmill.plans import curve_build, end_to_end, nightly, quote_ingest
from volmill.queries.curves import delta_hedged_pnl
from volmill.schemas import CURVE_KEY
from volmill.session import batched_reading
from volmill.sources.datasets import load, table_path
from volmill.sources.scratch import materialize
from volmill.sources.warehouse import Warehouse

INDEX_ID = 77
NIGHTLY_RUNS = (date(2025, 2, 28), date(2025, 3, 3), date(2025, 3, 31))


def _compute_atm_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    return atm_vol(option_pairs(load(spark, data_dir, "option_quotes")))


def _compute_30_day_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_structure.tenor_series(_compute_atm_vol(spark, data_dir), 30)


def _load_daily_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_tickers(load(spark, data_dir, "option_quotes"))


def _compute_daily_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_variance(normalize_bars(load(spark, data_dir, "minute_bars")))


def front_maturities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five nearest expiries per underlying and day."""
    warehouse = Warehouse.temporary(spark)
    warehouse.curve_table("atm").replace(_compute_atm_vol(spark, data_dir))
    return curve_build.publish_maturities(warehouse)


def backfill_to_maturities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build curves from a twenty-year backfill of the watchlist and return the front maturities with slopes."""
    source_quotes = load(spark, data_dir, "option_quotes")
    watchlist = load(spark, data_dir, "watchlist")
    return end_to_end.backfill_to_maturities(
        Warehouse.temporary(spark), source_quotes, watchlist
    )


def extend_backfill_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill symbols before M, then those from G onward, and compare the front maturities after each run."""
    warehouse = Warehouse.temporary(spark)
    source_quotes = load(spark, data_dir, "option_quotes")
    universe = symbol_universe(load(spark, data_dir, "watchlist"), "options")
    join_keys = ["c_date", "stocks_id", "maturity_rank"]
    initial_maturities = end_to_end.backfill_to_maturities(
        warehouse, source_quotes, universe.where("symbol < 'M'")
    )
    initial_atm = materialize(
        initial_maturities.selectExpr(*join_keys, "iv_atm AS iv_atm_before")
    )
    maturities = end_to_end.backfill_to_maturities(
        warehouse, source_quotes, universe.where("symbol >= 'G'")
    )
    quotes = quote_ingest.backfilled_quotes(warehouse, *quote_ingest.BACKFILL_YEARS)
    with batched_reading(spark):
        quote_counts = materialize(quotes.groupBy(*CURVE_KEY).count())
    joined_df = maturities.join(quote_counts, list(CURVE_KEY)).join(
        initial_atm, join_keys, "left"
    )
    return joined_df.selectExpr(
        *maturities.columns, "count AS n_quotes", "iv_atm_before"
    )


def maturity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the front maturities to wide format, with one row per underlying and day."""
    return term_structure.maturity_matrix(
        term_structure.front_maturities(_compute_atm_vol(spark, data_dir))
    )


def constant_maturity_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute at-the-money volatility at constant maturities of 30, 60, 90 and 180 days."""
    return term_structure.constant_maturity_vol(_compute_atm_vol(spark, data_dir))


def forward_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward volatility between adjacent expiries and flag decreases in total variance."""
    return term_structure.forward_vol(_compute_atm_vol(spark, data_dir))


def implied_vol_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's 30-day implied volatility within the underlying's trailing one-year window."""
    return screens.implied_vol_rank(_compute_30_day_iv(spark, data_dir))


def top_vol_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten largest moves in 30-day implied volatility."""
    return screens.top_vol_movers(_compute_30_day_iv(spark, data_dir))


def sector_vol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean and median 30-day implied volatility, per sector and overall."""
    watchlist = load(spark, data_dir, "watchlist")
    return screens.sector_vol_summary(
        _compute_30_day_iv(spark, data_dir),
        _load_daily_tickers(spark, data_dir),
        watchlist,
    )


def implied_realized_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day implied volatility minus the latest monthly realized volatility available as of that day."""
    rolling_vol = rolling_realized_vol(_compute_daily_variances(spark, data_dir))
    return cross_feed.implied_realized_spread(
        _compute_30_day_iv(spark, data_dir),
        _load_daily_tickers(spark, data_dir),
        rolling_vol,
    )


def variance_risk_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each expired curve's implied variance minus the variance realized up to its expiry."""
    atm = _compute_atm_vol(spark, data_dir)
    tickers = _load_daily_tickers(spark, data_dir)
    return cross_feed.variance_risk_premium(
        atm, tickers, _compute_daily_variances(spark, data_dir)
    )


def implied_correlation(
    spark: SparkSession, data_dir: str, index_id: int = INDEX_ID
) -> DataFrame:
    """Compute the average correlation among underlyings implied by index options, per day and tenor."""
    return signals.implied_correlation(constant_maturity_vol(spark, data_dir), index_id)


def vol_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-session returns of delta-hedged straddles by quintile of implied minus realized volatility."""
    pairs = materialize(option_pairs(load(spark, data_dir, "option_quotes")))
    iv_30d = term_structure.tenor_series(atm_vol(pairs), 30)
    rolling_vol = rolling_realized_vol(_compute_daily_variances(spark, data_dir))
    signal = cross_feed.implied_realized_spread(
        iv_30d, _load_daily_tickers(spark, data_dir), rolling_vol
    )
    return signals.backtest_signal(signal, pairs, delta_hedged_pnl(spark, data_dir))
