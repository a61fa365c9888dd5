"""Queries that run each streaming job by replaying a stored table in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volmill.functions.text import extract_file_date
from volmill.queries.bars import trading_days
from volmill.sources.datasets import load
from volmill.sources.warehouse import Warehouse
from volmill.streaming import bars, quotes
from volmill.streaming.runner import StreamJob, replay


def _replay_quotes(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return replay(
        job_cls(Warehouse.temporary(spark)),
        load(spark, data_dir, "option_quotes"),
        F.col("ingest_seq"),
    )


def _replay_bars(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    file_epoch_day = F.unix_date(extract_file_date("source_file"))
    return replay(
        job_cls(Warehouse.temporary(spark)),
        load(spark, data_dir, "minute_bars"),
        file_epoch_day,
    )


def stream_dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of quotes from overlapping pulls, emitting the first record for each key."""
    return _replay_quotes(quotes.FirstCopies, spark, data_dir)


def stream_option_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish option pairs as calls and puts arrive in separate batches."""
    return _replay_quotes(quotes.OptionPairs, spark, data_dir)


def stream_curve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update curve headers incrementally as new strikes arrive."""
    return _replay_quotes(quotes.CurveHeaders, spark, data_dir)


def stream_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the date range, quote count and maximum delivery delay per underlying during the load."""
    return _replay_quotes(quotes.LoadCoverage, spark, data_dir)


def stream_realized_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily realized volatility as bar files arrive, applying corrections from late-arriving data."""
    return _replay_bars(bars.RealizedVol, spark, data_dir)


def stream_bucket_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest close of each five-minute bucket as bars and corrections arrive."""
    return _replay_bars(bars.BucketCloses, spark, data_dir)


def stream_bar_activity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol's contiguous runs of bars as they arrive."""
    return _replay_bars(bars.ActivityRuns, spark, data_dir)


def stream_ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bars for watchlist tickers from a stream of vendor file lines."""
    file_listing = load(spark, data_dir, "bar_files")
    watchlist = load(spark, data_dir, "watchlist")
    job = bars.BarIngest(
        Warehouse.temporary(spark),
        file_listing,
        watchlist,
        trading_days(spark, data_dir),
    )
    return replay(job, load(spark, data_dir, "bar_file_lines"), F.col("line_id"))
