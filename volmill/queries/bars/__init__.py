"""Queries that ingest, normalize and resample minute bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volmill.functions.text import extract_file_date
from volmill.functions.time import CLOCK_SESSION_WITH_CLOSE, to_local_timestamp
from volmill.operators import bar_lines, bars, calendar
from volmill.operators.dedup import union_by_name
from volmill.operators.open_columns import column_profile
from volmill.operators.universe import symbol_universe
from volmill.plans import bar_ingest, end_to_end, full_landing
from volmill.sources.bar_folder import write_bar_folder
from volmill.sources.datasets import load
from volmill.sources.minute_closes import estimate_bucket_count
from volmill.sources.scratch import materialize, create_scratch_folder
from volmill.sources.warehouse import Warehouse

CALENDAR_SPAN = (date(2005, 1, 1), date(2025, 12, 31))
DELIVERY_SPAN = (date(2025, 2, 10), date(2025, 3, 14))


def _restore_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[str, DataFrame, DataFrame, date, date]:
    """Restore the archived delivery as gzip CSV files, and return its folder, tickers, holidays and date range."""
    folder = create_scratch_folder(spark, "vendor")
    write_bar_folder(
        load(spark, data_dir, "bar_files"),
        load(spark, data_dir, "bar_file_lines"),
        folder,
    )
    return (
        folder,
        load(spark, data_dir, "watchlist"),
        load(spark, data_dir, "market_holidays"),
        *DELIVERY_SPAN,
    )


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange's trading days from 2005 to 2025."""
    return calendar.trading_days(
        load(spark, data_dir, "market_holidays"), *CALENDAR_SPAN
    )


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed tickers' bars from the vendor's gzip CSV files, partitioned by day."""
    warehouse = Warehouse.temporary(spark)
    bar_ingest.ingest_bars(warehouse, *_restore_delivery(spark, data_dir))
    return warehouse.bars().read()


def ingest_bars_column_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bars with only the timestamp and close columns, under whichever names each file uses."""
    warehouse = Warehouse.temporary(spark)
    column_subset = bar_lines.BarColumns(("window_start", "close", "t", "c"))
    bar_ingest.ingest_bars(
        warehouse, *_restore_delivery(spark, data_dir), column_subset
    )
    return warehouse.bars(column_subset).read()


def reingest_bar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reingest the delivery over existing bars, and return the row count and volume per day and ticker."""
    warehouse = Warehouse.temporary(spark)
    table = warehouse.bars()
    table.append(
        load(spark, data_dir, "minute_bars").withColumn(
            "file_date", extract_file_date("source_file")
        )
    )
    outcomes = bar_ingest.ingest_bars(warehouse, *_restore_delivery(spark, data_dir))
    return (
        table.read()
        .groupBy("file_date", F.upper("ticker").alias("ticker"))
        .agg(F.count("*").alias("n_rows"), F.sum("volume").alias("total_volume"))
        .join(
            outcomes.selectExpr("file_date", "status = 'OK' AS replaced"),
            "file_date",
            "left",
        )
        .fillna({"replaced": False})
    )


def flat_files_to_realized_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility end to end from the vendor's gzip CSV files."""
    return end_to_end.flat_files_to_realized_vol(
        Warehouse.temporary(spark), *_restore_delivery(spark, data_dir)
    )


def land_all_vendor_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds with all vendor columns, and return a daily profile of each column."""
    warehouse = Warehouse.temporary(spark)
    feeds = {
        "options": full_landing.land_full_responses(
            warehouse, load(spark, data_dir, "quote_responses")
        ),
        "bars": full_landing.land_full_bars(
            warehouse, *_restore_delivery(spark, data_dir)
        ),
    }
    return union_by_name(
        [
            column_profile(df).select(F.lit(feed).alias("feed"), "*")
            for feed, df in feeds.items()
        ]
    )


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid bars with normalized symbols, epoch milliseconds and exchange-local timestamps."""
    normalized = bars.normalize_bars(load(spark, data_dir, "minute_bars"))
    return normalized.select(
        "symbol", "epoch_ms", "ts_ny", "trade_date", "close", "source_file"
    )


def bucket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closes and log returns at 1, 5, 15 and 30 minutes that are used to compute realized volatility."""
    returns = bars.bucket_returns(
        bars.normalize_bars(load(spark, data_dir, "minute_bars"))
    )
    return returns.select("symbol", "trade_date", "k", "t_bucket", "close_k", "r")


def last_bar_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last bar's timestamp and close per clock-aligned interval, from the bucketed minute closes table."""
    normalized = bars.normalize_bars(load(spark, data_dir, "minute_bars"))
    closes = Warehouse.temporary(spark).minute_closes(estimate_bucket_count(normalized))
    closes.land(normalized.withColumn("file_date", extract_file_date("source_file")))
    timestamps = {
        "t_bucket": to_local_timestamp("trade_date", "bucket_ms"),
        "ts_ny": to_local_timestamp("trade_date", "clock_ms"),
    }
    last_bars = bars.closing_bars(
        closes.read(), [CLOCK_SESSION_WITH_CLOSE]
    ).withColumns(timestamps)
    return last_bars.selectExpr(
        "symbol", "trade_date", "k", *timestamps, "close_k AS close"
    )


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars to 5-, 15- and 30-minute bars and full-session bars."""
    return bars.resample_bars(bars.normalize_bars(load(spark, data_dir, "minute_bars")))
