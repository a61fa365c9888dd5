"""Nightly job that incrementally processes both feeds and publishes a point-in-time snapshot of the signal."""

import logging
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill import schemas
from volmill.operators.cross_feed import implied_realized_spread
from volmill.operators.dedup import union_by_name
from volmill.operators.realized import ANCHORED_MEAN, rolling_realized_vol
from volmill.operators.term_structure import tenor_series
from volmill.operators.tickers import daily_tickers
from volmill.plans import curve_build, realized_vol
from volmill.schemas import (
    CURVE_KEY,
    DATE,
    DAY_KEY,
    DOUBLE,
    LONG,
    SYMBOL_DAY,
    TEXT,
    columns,
)
from volmill.sources import files
from volmill.sources.file_sets import find_new_or_changed_files
from volmill.sources.quote_inventory import (
    INVENTORY_SCHEMA,
    REQUIRED_COLUMNS,
    QuoteInventory,
)
from volmill.sources.scratch import materialize
from volmill.sources.tables import DatedTable, distinct_days, read_table, write_table
from volmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SIGNAL_TENOR_DAYS = 30
SIGNAL_INTERVAL = 5
SIGNAL_SERIES_SCHEMA = columns(stocks_id=LONG, c_date=DATE, iv=DOUBLE, ticker=TEXT)


def signal_snapshots(warehouse: Warehouse) -> DatedTable:
    """Return the table of published signal snapshots, partitioned by run date."""
    return warehouse.by_day(
        "signals/implied_realized", schemas.SIGNAL_SNAPSHOTS, "run_date", ["stocks_id"]
    )


def _latest_marker_date(warehouse: Warehouse, folder: str) -> date | None:
    markers = files.glob_paths(warehouse.spark, f"{folder}/[0-9]*")
    return date.fromisoformat(files.base_name(markers[-1])) if markers else None


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def _signal_series_table(warehouse: Warehouse) -> DatedTable:
    return warehouse.by_month(
        "carried/signal_series", SIGNAL_SERIES_SCHEMA, "c_date", ["stocks_id"]
    )


def _build_signal_series(atm: DataFrame, quotes: DataFrame) -> DataFrame:
    return tenor_series(atm, SIGNAL_TENOR_DAYS).join(
        daily_tickers(quotes), list(DAY_KEY), "left"
    )


def _curves_in_replaced_file_ranges(
    warehouse: Warehouse, entries: DataFrame
) -> DataFrame:
    """Return the stored rows in the replaced files' previous date and ID ranges, from the tables updated last."""
    start, end, min_id, max_id = entries.agg(
        F.min("min_d"), F.max("max_d"), F.min("min_id"), F.max("max_id")
    ).first()
    years = range(start.year, end.year + 1) if start else range(0)
    stored = union_by_name(
        [
            curve_build.read_curated(warehouse, "curve_headers", years),
            _signal_series_table(warehouse).read(),
        ]
    )
    return stored.where(
        F.col("c_date").between(start, end) & F.col("stocks_id").between(min_id, max_id)
    )


def _recompute_affected_curves(
    warehouse: Warehouse, quotes: DataFrame, affected_keys: DataFrame
) -> None:
    """Recompute the affected curves and upsert the signal series for their underlyings and dates."""
    curve_build.update_curves(warehouse, quotes, affected_keys)
    join_keys = list(DAY_KEY)
    days = distinct_days(affected_keys, "c_date")
    inputs = warehouse.curve_table("atm").read(days), quotes.where(
        F.col("c_date").isin(days)
    )
    updates = _build_signal_series(
        *(df.join(affected_keys, join_keys, "left_semi") for df in inputs)
    )
    _signal_series_table(warehouse).upsert(
        updates, affected_keys.select(join_keys), days
    )


def _apply_new_quotes(
    warehouse: Warehouse, inventory: QuoteInventory, run_date: date
) -> None:
    """Process quotes that are in new or changed files, or were received after the last successful run's watermark."""
    checkpoint_dir = warehouse.path("_progress", "nightly", "curves")
    entries = inventory.entries()
    last_run_date = _latest_marker_date(warehouse, checkpoint_dir)
    processed_files = read_table(
        warehouse.spark, checkpoint_dir, "files", INVENTORY_SCHEMA
    )

    def read_as_of_run_date(file_entries: DataFrame) -> DataFrame:
        return inventory.read(file_entries).where(
            F.col("received_at") < _utc_midnight(run_date + timedelta(1))
        )

    if last_run_date is None or processed_files.isEmpty():
        quotes = read_as_of_run_date(entries)
        series = _signal_series_table(warehouse)
        curve_build.build_curves(warehouse, quotes=quotes)
        series.replace(
            _build_signal_series(curve_build.read_curated(warehouse, "atm"), quotes),
            series.periods(),
        )
    else:
        new_files = find_new_or_changed_files(entries, processed_files)
        watermark = _utc_midnight(last_run_date + timedelta(1))
        pending_files = entries.where(F.col("last_received") >= watermark).join(
            new_files, "path", "left_anti"
        )
        changes = [
            read_as_of_run_date(new_files),
            read_as_of_run_date(pending_files).where(F.col("received_at") >= watermark),
            _curves_in_replaced_file_ranges(
                warehouse, processed_files.join(new_files, "path", "left_semi")
            ),
        ]
        affected_keys = materialize(
            union_by_name([df.select(*CURVE_KEY) for df in changes])
            .dropna(subset=DAY_KEY)
            .distinct()
        )
        _recompute_affected_curves(
            warehouse,
            read_as_of_run_date(inventory.holding(affected_keys)),
            affected_keys,
        )
    write_table(entries, checkpoint_dir, "files")
    files.write_marker(warehouse.spark, checkpoint_dir, run_date.isoformat())


def _latest_signal(warehouse: Warehouse) -> DataFrame:
    latest_record = F.max(F.struct("c_date", "iv", "ticker")).alias("newest")
    latest = (
        _signal_series_table(warehouse)
        .read()
        .groupBy("stocks_id")
        .agg(latest_record)
        .select("stocks_id", "newest.*")
    )
    daily = (
        warehouse.realized_vol(ANCHORED_MEAN.name)
        .read()
        .where(f"k = {SIGNAL_INTERVAL} AND n_ret > 0")
    )
    rolling = rolling_realized_vol(
        daily.selectExpr(*SYMBOL_DAY, "rv * n_ret AS variance")
    )
    return implied_realized_spread(latest.drop("ticker"), latest.drop("iv"), rolling)


def nightly_update(
    warehouse: Warehouse,
    run_date: date,
    quote_files: str | None = None,
    bar_files: str | None = None,
) -> DataFrame:
    """Update curves and realized volatility through ``run_date``, then publish and return that date's snapshot.

    The snapshot has each underlying's latest 30-day implied volatility minus its monthly realized volatility. A run
    reads the quotes received by the end of its UTC date, by default from ``inbox/quotes``, and the daily bar files up
    to that date, by default from ``inbox/bars``. Every step is idempotent, so a failed run can be retried, and the
    next run catches up on a missed night. The tables cannot be rolled back, so run dates must never decrease.

    New and replaced quote files are detected by file identity, regardless of quote dates. Affected curves are
    recomputed from the files that may contain them, so quote files must stay in place; no other files are opened.
    """
    spark = warehouse.spark
    started_dir = warehouse.path("_progress", "nightly", "started")
    if (
        last_started := _latest_marker_date(warehouse, started_dir) or run_date
    ) > run_date:
        raise ValueError(
            f"A run for {last_started} has begun, so the tables know more than a run for {run_date} may"
        )
    quote_files = quote_files or warehouse.path("inbox", "quotes")
    inventory = QuoteInventory(
        spark, quote_files, warehouse.path("inventories", "nightly")
    )
    inventory.refresh(retry_unreadable=True)
    inventory.require_sound((*REQUIRED_COLUMNS, "received_at"))
    files.write_marker(spark, started_dir, run_date.isoformat())

    _apply_new_quotes(warehouse, inventory, run_date)
    realized_vol.close_days(
        warehouse, bar_files or warehouse.path("inbox", "bars", "*"), run_date
    )
    snapshots = signal_snapshots(warehouse)
    snapshots.replace(
        _latest_signal(warehouse).withColumn("run_date", F.lit(run_date)), [run_date]
    )
    log.info("Published %s", snapshots.folder(run_date))
    return snapshots.read([run_date])
