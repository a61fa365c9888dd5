"""Resumable end-to-end pipelines that take each feed from source to published output in one call."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame

from volmill.plans import bar_ingest, curve_build, quote_ingest, realized_vol
from volmill.schemas import CURVE_KEY
from volmill.session import batched_reading
from volmill.sources import files
from volmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _resume_stages(
    warehouse: Warehouse, run_id: str, stages: Mapping[str, Callable[[], object]]
) -> None:
    """Run the stages starting at the first without a completion marker, writing a marker after each one."""
    spark = warehouse.spark
    progress_dir = warehouse.path("_progress", run_id)
    for name in dropwhile(
        lambda stage: files.has_marker(spark, progress_dir, stage), stages
    ):
        log.info("%s: stage %s started", run_id, name)
        stages[name]()
        files.write_marker(spark, progress_dir, name)


def backfill_to_maturities(
    warehouse: Warehouse,
    source: DataFrame,
    tickers: DataFrame,
    first_year: int = quote_ingest.BACKFILL_YEARS[0],
    last_year: int = quote_ingest.BACKFILL_YEARS[1],
) -> DataFrame:
    """Backfill the listed symbols, build those years' curves from the ingested quotes, and publish the maturity ladder.

    Symbols ingested by earlier runs are retained even if no longer listed. The curves and ladder are rebuilt from all
    ingested symbols whenever the backfill has changed. Returns the ladder with the slope of each curve.
    """
    quote_ingest.backfill_quotes(warehouse, source, tickers, first_year, last_year)
    years = range(first_year, last_year + 1)

    def build_stage(table_name: str) -> None:
        quotes = (
            quote_ingest.backfilled_quotes(warehouse, first_year, last_year)
            if table_name == "pairs"
            else None
        )
        with batched_reading(warehouse.spark):
            curve_build.build_table(warehouse, table_name, years, quotes)

    stages = {
        **{
            table_name: partial(build_stage, table_name)
            for table_name in curve_build.STAGES
        },
        "maturities": partial(curve_build.publish_maturities, warehouse, years),
    }
    version = quote_ingest.backfill_version(warehouse, first_year, last_year)
    _resume_stages(
        warehouse, f"backfill_to_maturities_{first_year}-{last_year}_{version}", stages
    )

    slopes = curve_build.read_curated(warehouse, "curve_headers", years).select(
        *CURVE_KEY, "slope"
    )
    ladder = curve_build.read_maturities(warehouse, years).join(slopes, list(CURVE_KEY))
    return ladder.select(
        "c_date", "stocks_id", "maturity_rank", "expiration_date", "iv_atm", "slope"
    )


def flat_files_to_realized_vol(
    warehouse: Warehouse,
    source_dir: str,
    tickers: DataFrame,
    holidays: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Ingest the vendor files for days not yet loaded, compute their realized volatility, and return all results.

    Each day's load status is logged and written to ``reports/bar_loads``.
    """
    bar_ingest.ingest_bars(
        warehouse, source_dir, tickers, holidays, start, end, resume=True
    )
    return realized_vol.measure_landed_days(warehouse)
