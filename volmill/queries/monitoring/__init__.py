"""Monitoring queries for load coverage, missing data, data quality and cross-feed reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volmill.operators import (
    activity,
    coverage,
    cross_feed,
    intraday,
    ledger,
    responses,
    tickers,
    universe,
)
from volmill.operators.bars import bucket_returns, daily_closes, normalize_bars
from volmill.operators.curves import atm_vol
from volmill.operators.pairs import option_pairs
from volmill.sources.datasets import load


def _load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "option_quotes")


def _load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_bars(load(spark, data_dir, "minute_bars"))


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first date, last date and quote count per underlying since 2007, ordered by descending count."""
    return coverage.load_coverage(_load_quotes(spark, data_dir)).orderBy(
        F.desc("n"), "stocks_id"
    )


def quote_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw quotes per pulled symbol and in total."""
    return coverage.quote_row_counts(_load_quotes(spark, data_dir))


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that the vendor redelivered with different values."""
    return coverage.quote_revisions(_load_quotes(spark, data_dir))


def quote_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which an underlying has no quotes."""
    return coverage.quote_calendar_gaps(
        _load_quotes(spark, data_dir), load(spark, data_dir, "market_holidays")
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts recorded in the load ledger against the landed quotes."""
    return ledger.ledger_reconciliation(
        load(spark, data_dir, "ingestions"), _load_quotes(spark, data_dir)
    )


def ledger_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed date ranges that were never loaded and need to be retried."""
    return ledger.ledger_missing_ranges(load(spark, data_dir, "ingestions"))


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor requests that never received a valid response and need to be retried."""
    return responses.failed_requests(load(spark, data_dir, "quote_responses"))


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feed and symbol, including watchlist symbols with no data and data with no watchlist match."""
    watchlist = load(spark, data_dir, "watchlist")
    bar_symbols = load(spark, data_dir, "minute_bars").select(
        F.upper("ticker").alias("symbol")
    )
    options_coverage = universe.universe_coverage(
        watchlist, _load_quotes(spark, data_dir), "options"
    )
    return options_coverage.union(
        universe.universe_coverage(watchlist, bar_symbols, "bars")
    )


def bar_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars in each landed file that have valid keys, are late, are in session or lack a valid close."""
    return activity.bar_file_quality(load(spark, data_dir, "minute_bars"))


def bar_session_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bar completeness per symbol and trading session."""
    return activity.session_completeness(_load_bars(spark, data_dir))


def bar_activity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's contiguous runs of bars; trading halts and feed outages appear as gaps between runs."""
    return activity.activity_runs(_load_bars(spark, data_dir)).drop("end_date")


def bar_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-minute closes that spike and immediately revert."""
    return intraday.bar_price_spikes(_load_bars(spark, data_dir))


def ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker history of each underlying."""
    return tickers.ticker_history(_load_quotes(spark, data_dir))


def ticker_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group underlyings linked by renamed or reused tickers, where joining on ticker can conflate companies."""
    return tickers.ticker_identity_groups(_load_quotes(spark, data_dir))


def spot_close_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the spot price in the options feed against the session's last close in the bar feed."""
    quotes = _load_quotes(spark, data_dir)
    closes = daily_closes(_load_bars(spark, data_dir))
    return cross_feed.spot_close_reconciliation(
        atm_vol(option_pairs(quotes)), tickers.daily_tickers(quotes), closes
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bid-ask spread quantiles, for choosing the threshold at which a curve is flagged as tight."""
    return coverage.approx_spread_quantiles(option_pairs(_load_quotes(spark, data_dir)))


def approx_contract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct option contract counts by underlying and month, with totals."""
    return coverage.approx_contract_counts(_load_quotes(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles of each day's returns to detect market stress or corrupt data."""
    return coverage.approx_return_quantiles(bucket_returns(_load_bars(spark, data_dir)))
