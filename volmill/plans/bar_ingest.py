"""Ingestion of the vendor's daily minute-bar files."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from volmill.operators.bar_lines import (
    STANDARD_COLUMNS,
    BarColumns,
    filter_lines,
    parse_bars,
)
from volmill.operators.calendar import trading_days
from volmill.operators.run_status import DAY_STATUSES, label_days
from volmill.operators.universe import symbol_universe
from volmill.plans.reports import write_outcomes
from volmill.schemas import BOOL, DATE, LONG, REJECTED_LINES, TEXT, columns
from volmill.sources import files
from volmill.sources.bar_folder import Delivery, read_bar_folder
from volmill.sources.scratch import materialize
from volmill.sources.tables import DatedTable, distinct_days
from volmill.sources.values import create_local_dataframe
from volmill.sources.warehouse import Warehouse

DAY_STATUS_SCHEMA = columns(
    file_date=DATE, is_delivered=BOOL, message=TEXT, n_rows=LONG
)

DayOutcomes = Mapping[date, tuple[str | None, int]]


def rejected_bar_lines(warehouse: Warehouse) -> DatedTable:
    """Return the quarantine table of lines that did not match their header, with the source file of each."""
    return warehouse.by_day("rejected/bar_lines", REJECTED_LINES, "file_date")


def read_bar_delivery(
    source_dir: str,
    tickers: DataFrame,
    days: Sequence[date],
    bar_columns: BarColumns = STANDARD_COLUMNS,
) -> Delivery:
    """Read the vendor files for ``days``, keeping only the lines of listed tickers and the rejected lines."""
    universe = materialize(symbol_universe(tickers, "bars"))
    return read_bar_folder(
        universe.sparkSession,
        source_dir,
        days,
        lambda blocks: filter_lines(blocks, universe, bar_columns),
    )


def report_day_outcomes(
    warehouse: Warehouse, name: str, days: Iterable[date], outcomes: DayOutcomes
) -> DataFrame:
    """Write, log and return each day's load status, given the error message and row count of each delivered day."""
    status_rows = [
        (day, day in outcomes, *outcomes.get(day, (None, 0))) for day in sorted(days)
    ]
    report = label_days(
        create_local_dataframe(warehouse.spark, status_rows, DAY_STATUS_SCHEMA)
    )
    write_outcomes(
        report.coalesce(1), warehouse.path("reports", "bar_loads"), name, DAY_STATUSES
    )
    return report


def _land_delivery(
    warehouse: Warehouse, delivery: Delivery, bar_columns: BarColumns
) -> DayOutcomes:
    table = warehouse.bars(bar_columns)
    table.replace(
        parse_bars(delivery.lines.where("is_sound"), bar_columns), delivery.usable_days
    )
    rejected_bar_lines(warehouse).replace(
        delivery.lines.where("NOT is_sound"), delivery.usable_days
    )
    for day in delivery.usable_days:
        files.write_marker(warehouse.spark, table.folder(day))
    return delivery.days


def ingest_bars(
    warehouse: Warehouse,
    source_dir: str,
    tickers: DataFrame,
    holidays: DataFrame,
    start: date,
    end: date,
    bar_columns: BarColumns = STANDARD_COLUMNS,
    resume: bool = False,
) -> DataFrame:
    """Ingest listed tickers' bars from the gzip CSV files in ``source_dir`` and return each trading day's load status.

    An 'OK' day overwrites its partition, and an 'EMPTY' day, which has no listed ticker, is left with no rows.
    'MISSING' and 'ERROR' days keep their existing data and do not fail the job. With ``resume``, days completed by an
    earlier run are skipped. The statuses are also written to ``reports/bar_loads``. A column subset is stored
    separately from the full bars and never modifies them.
    """
    table = warehouse.bars(bar_columns)
    days = set(distinct_days(trading_days(holidays, start, end), "trade_date"))
    outcomes = dict.fromkeys(
        days & table.periods(holding=files.FINISHED_MARKER) if resume else (), (None, 0)
    )
    if outcomes:
        outcomes |= {
            day: (None, n)
            for day, n in table.read(outcomes).groupBy("file_date").count().collect()
        }
    if pending := sorted(days - outcomes.keys()):
        outcomes |= _land_delivery(
            warehouse,
            read_bar_delivery(source_dir, tickers, pending, bar_columns),
            bar_columns,
        )
    return report_day_outcomes(warehouse, f"{start}_{end}", days, outcomes)
