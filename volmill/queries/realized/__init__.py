"""Realized volatility and other statistics of intraday returns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volmill.functions.text import extract_file_date
from volmill.operators import intraday, realized
from volmill.operators.bars import flag_late_bars, normalize_bars
from volmill.schemas import FILE_STATUS
from volmill.sources.datasets import load, table_path
from volmill.sources.minute_closes import estimate_bucket_count
from volmill.sources.scratch import create_scratch_folder
from volmill.sources.values import create_local_dataframe
from volmill.sources.warehouse import Warehouse

INDEX_SYMBOL = "QZINDX"
DAILY_RUNS = (date(2025, 3, 27), date(2025, 3, 28))


def _load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_bars(load(spark, data_dir, "minute_bars"))


def realized_vol_all_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four realized volatility profiles from one table of minute closes, bucketed to avoid a shuffle."""
    bars = _load_bars(spark, data_dir)
    closes_table = Warehouse.temporary(spark).minute_closes(estimate_bucket_count(bars))
    closes_table.land(bars.withColumn("file_date", extract_file_date("source_file")))
    return realized.realized_vol_by_profile(closes_table.read())


def overnight_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overnight returns, which only the overnight profile includes, and their share of daily variance."""
    return realized.overnight_returns(_load_bars(spark, data_dir))


def volatility_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean volatility for the four profiles and four sampling intervals."""
    return realized.volatility_signature(_load_bars(spark, data_dir))


def rolling_realized_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trailing daily, weekly, monthly and exponentially weighted volatility."""
    return realized.rolling_realized_vol(
        realized.daily_variance(_load_bars(spark, data_dir))
    )


def jump_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily upside and downside variance, and the share of variance due to jumps."""
    return intraday.jump_variation(_load_bars(spark, data_dir))


def intraday_vol_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each symbol's variance over the trading day."""
    return intraday.intraday_vol_profile(_load_bars(spark, data_dir))


def realized_beta(
    spark: SparkSession, data_dir: str, index_symbol: str = INDEX_SYMBOL
) -> DataFrame:
    """Compute each symbol's monthly beta and correlation against the index."""
    return intraday.realized_beta(_load_bars(spark, data_dir), index_symbol)
