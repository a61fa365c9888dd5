"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volmill import schemas
from volmill.operators import coverage, ledger, run_status
from volmill.operators.bar_lines import BarColumns
from volmill.operators.bars import SAMPLING_INTERVALS, normalize_bars
from volmill.operators.calendar import trading_days, whole_years
from volmill.operators.curves import TIGHT_SPREAD
from volmill.operators.open_columns import column_profile
from volmill.operators.pulls import Pull
from volmill.operators.realized import ANCHORED_MEAN, CLOCK_SUM_GATED, PROFILES
from volmill.plans import (
    bar_ingest,
    curve_build,
    end_to_end,
    full_landing,
    nightly,
    quote_ingest,
    raw_folder,
    realized_vol,
)
from volmill.queries import all_queries
from volmill.session import build_session
from volmill.sources.pull_outputs import WRITE_OPTIONS
from volmill.sources.quote_files import read_drifting_quotes
from volmill.sources.scans import (
    conform_to_schema,
    read_bar_closes,
    read_reference_list,
    read_quotes,
    scan_parquet,
)
from volmill.sources.scratch import materialize
from volmill.sources.tables import write_table
from volmill.sources.warehouse import Warehouse
from volmill.streaming.bars import ActivityRuns, BarIngest, BucketCloses, RealizedVol
from volmill.streaming.quotes import (
    CurveHeaders,
    FirstCopies,
    LoadCoverage,
    OptionPairs,
)
from volmill.streaming.runner import StreamJob

Args = argparse.Namespace
Command = Callable[[Warehouse, Args], DataFrame]

STREAMING_JOBS = {
    job.name: job
    for job in (
        FirstCopies,
        OptionPairs,
        CurveHeaders,
        LoadCoverage,
        RealizedVol,
        BucketCloses,
        ActivityRuns,
    )
}
DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
RANGE_ARG = {"nargs": 2, "metavar": ("LOW", "HIGH")}
FLAG_ARG = {"action": "store_true"}

# Options shared by multiple commands.
QUOTE_SOURCE_OPTIONS = {
    "source": {
        "required": True,
        "nargs": "+",
        "help": "Parquet files of the vendor's quotes",
    },
    "keep_unknown": {**FLAG_ARG, "help": "keep all other columns too, as text"},
}
RESPONSE_OPTIONS = {
    "source": {
        "required": True,
        "nargs": "+",
        "help": "Parquet files of the vendor's raw answers",
    }
}
TICKER_OPTIONS = {
    "tickers": {
        "required": True,
        "help": "CSV or Parquet list with a symbol or ticker column",
    }
}
DATE_RANGE_OPTIONS = {
    "start": {**DATE_ARG, "required": True},
    "end": {**DATE_ARG, "required": True, "help": "inclusive"},
}
BACKFILL_OPTIONS = {
    **QUOTE_SOURCE_OPTIONS,
    **TICKER_OPTIONS,
    "years": {**RANGE_ARG, "type": int, "default": quote_ingest.BACKFILL_YEARS},
}
YEAR_OPTIONS = {
    "year": {"type": int},
    "start": {**DATE_ARG, "help": "widened to whole years"},
    "end": DATE_ARG,
}
CALENDAR_OPTIONS = {
    "holidays": {
        "required": True,
        "help": "CSV or Parquet list with a holiday_date column",
    },
    **DATE_RANGE_OPTIONS,
}
BAR_DELIVERY_OPTIONS = {
    "source": {"required": True, "help": "the vendor's folder of gzip CSV files"},
    **TICKER_OPTIONS,
    **CALENDAR_OPTIONS,
}
BAR_FILE_OPTIONS = {
    "bars": {"required": True, "help": "pattern of landed Parquet bar files"}
}
PROFILE_OPTIONS = {"profile": {"choices": PROFILES, "default": ANCHORED_MEAN.name}}
INTERVAL_OPTIONS = {
    "intervals": {
        "nargs": "+",
        "type": int,
        "default": SAMPLING_INTERVALS,
        "metavar": "MINUTES",
    }
}
OVERWRITE_OPTIONS = {
    "overwrite": {**FLAG_ARG, "help": "recompute days that already have an output"}
}
STREAMING_OPTIONS = {
    "inbox": {"required": True, "help": "the folder in which Parquet files arrive"},
    "every": {"help": "keep running with this trigger interval, such as '1 minute'"},
    "max_files": {"type": int, "help": "the most files per batch"},
}

COMMANDS: dict[str, tuple[Command, dict[str, dict]]] = {}


def command(**options: dict) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand named after it, with the given argparse options."""

    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


def _read_quotes_and_tickers(
    spark: SparkSession, args: Args
) -> tuple[DataFrame, DataFrame]:
    if not args.keep_unknown:
        return read_quotes(spark, args.source), read_reference_list(spark, args.tickers)
    quotes_df = read_drifting_quotes(spark, args.source, keep_unknown=True)
    return quotes_df.drop("file_no", "row_no", "batch_no"), read_reference_list(
        spark, args.tickers
    )


def _read_holidays(spark: SparkSession, args: Args) -> DataFrame:
    return conform_to_schema(
        read_reference_list(spark, args.holidays),
        schemas.HOLIDAYS,
        optional=["holiday_name"],
    )


def _load_bar_delivery_args(
    spark: SparkSession, args: Args
) -> tuple[str, DataFrame, DataFrame, date, date]:
    return (
        args.source,
        read_reference_list(spark, args.tickers),
        _read_holidays(spark, args),
        args.start,
        args.end,
    )


def _run_stream(job: StreamJob, args: Args) -> DataFrame:
    if args.every:
        job.start(args.inbox, args.every, args.max_files).awaitTermination()
    else:
        job.catch_up(args.inbox, args.max_files)
    return job.result()


@command(
    **QUOTE_SOURCE_OPTIONS,
    **TICKER_OPTIONS,
    **DATE_RANGE_OPTIONS,
    dte={**RANGE_ARG, "type": int, "default": Pull.dte, "help": "days to expiry"},
    delta={**RANGE_ARG, "type": float, "default": Pull.delta, "help": "absolute delta"},
    format={"choices": WRITE_OPTIONS, "default": "parquet"},
    combine={**FLAG_ARG, "help": "also write one output for all symbols"},
    note={
        "type": json.loads,
        "help": "JSON object to store with the pull's ledger rows",
    },
)
def ingest_quotes(warehouse: Warehouse, args: Args) -> DataFrame:
    """Ingest one pull of option quotes per symbol and record it in the ingestion ledger."""
    pull_spec = Pull(args.start, args.end, tuple(args.dte), tuple(args.delta))
    quotes_df, tickers_df = _read_quotes_and_tickers(warehouse.spark, args)
    ingest_result = quote_ingest.ingest_quotes(
        warehouse, quotes_df, tickers_df, pull_spec, args.format, args.combine
    )
    return quote_ingest.record_pull(warehouse, ingest_result, args.note)


@command(
    **BACKFILL_OPTIONS,
    overwrite={
        **FLAG_ARG,
        "help": "land the listed symbols again even where they are finished",
    },
)
def backfill_quotes(warehouse: Warehouse, args: Args) -> DataFrame:
    """Backfill option quotes by year, skipping completed years and symbols."""
    quotes_df, tickers_df = _read_quotes_and_tickers(warehouse.spark, args)
    quote_ingest.backfill_quotes(
        warehouse, quotes_df, tickers_df, *args.years, args.overwrite
    )
    return quote_ingest.backfill_summary(warehouse, tickers_df, *args.years)


@command(**QUOTE_SOURCE_OPTIONS)
def unify_quotes(warehouse: Warehouse, args: Args) -> DataFrame:
    """Combine quote files with schema drift into one typed table, merged/unified_quotes."""
    quotes_df = read_drifting_quotes(warehouse.spark, args.source, args.keep_unknown)
    return write_table(quotes_df, warehouse.path("merged"), "unified_quotes")


@command(**RESPONSE_OPTIONS)
def land_full_responses(warehouse: Warehouse, args: Args) -> DataFrame:
    """Ingest raw vendor responses with all fields and profile each field by day."""
    responses_df = scan_parquet(warehouse.spark, args.source, schemas.RESPONSES)
    return column_profile(
        full_landing.land_full_responses(warehouse, responses_df)
    ).orderBy("feed_date", "column_name")


@command(**RESPONSE_OPTIONS)
def land_responses(warehouse: Warehouse, args: Args) -> DataFrame:
    """Parse raw vendor responses into one typed table."""
    return quote_ingest.land_responses(
        warehouse, scan_parquet(warehouse.spark, args.source, schemas.RESPONSES)
    )


@command(
    **RESPONSE_OPTIONS,
    landed={"nargs": "+", "help": "Parquet files of landed quotes to merge in first"},
    delta={**RANGE_ARG, "type": float, "default": quote_ingest.BACKFILL_DELTA},
)
def merge_responses(warehouse: Warehouse, args: Args) -> DataFrame:
    """Insert new quotes from raw vendor responses into the merged quote table."""
    if args.landed:
        quote_ingest.initialize_merged_quotes(
            warehouse, read_quotes(warehouse.spark, args.landed)
        )
    responses_df = scan_parquet(warehouse.spark, args.source, schemas.RESPONSES)
    return quote_ingest.merge_responses(warehouse, responses_df, tuple(args.delta))


@command(
    **RESPONSE_OPTIONS,
    delta={**RANGE_ARG, "type": float, "default": quote_ingest.BACKFILL_DELTA},
)
def pull_responses(warehouse: Warehouse, args: Args) -> DataFrame:
    """Ingest raw vendor responses into the raw folder by symbol, keeping all fields, and build the curves."""
    responses_df = scan_parquet(warehouse.spark, args.source, schemas.RESPONSES)
    return (
        raw_folder.pull_responses(warehouse, responses_df, tuple(args.delta))
        .groupBy("symbol")
        .count()
    )


@command(
    source={
        "required": True,
        "help": "a folder of files named PREFIX_SYMBOL_START_END_TAG.parquet",
    }
)
def adopt_raw_folder(warehouse: Warehouse, args: Args) -> DataFrame:
    """Import another loader's folder, keeping the first occurrence of each quote, and build the curves."""
    return raw_folder.adopt_raw_folder(warehouse, args.source).groupBy("symbol").count()


@command(
    retry={
        **FLAG_ARG,
        "help": "open the unreadable files again, though they have not changed",
    }
)
def refresh_inventory(warehouse: Warehouse, args: Args) -> DataFrame:
    """Refresh the raw folder's inventory and show new, changed, removed and unreadable files."""
    return (
        warehouse.quote_inventory()
        .refresh(args.retry)
        .orderBy(F.desc("status"), "path")
    )


@command()
def show_audits(warehouse: Warehouse, args: Args) -> DataFrame:
    """Show the row and violation counts recorded during the latest curve build's writes."""
    return curve_build.read_write_audits(warehouse)


@command(**YEAR_OPTIONS)
def build_curves(warehouse: Warehouse, args: Args) -> DataFrame:
    """Build the four curve tables from the raw quote folder for all or selected years."""
    return curve_build.build_curves(
        warehouse, whole_years(args.year, args.start, args.end)
    )


@command(
    new={
        "required": True,
        "nargs": "+",
        "help": "the files of the raw folder that came after the build",
    }
)
def update_curves(warehouse: Warehouse, args: Args) -> DataFrame:
    """Recompute only the curves affected by late-arriving quotes."""
    quotes_df, new_quotes_df = (
        read_quotes(warehouse.spark, paths)
        for paths in (warehouse.raw_quotes, args.new)
    )
    return (
        curve_build.update_curves(warehouse, quotes_df, new_quotes_df)
        .groupBy("action")
        .count()
    )


@command(**YEAR_OPTIONS)
def publish_maturities(warehouse: Warehouse, args: Args) -> DataFrame:
    """Write the maturity ladder for the five nearest expiries."""
    return curve_build.publish_maturities(
        warehouse, whole_years(args.year, args.start, args.end)
    )


@command(
    tight={
        "type": float,
        "default": TIGHT_SPREAD,
        "help": "the largest median spread of a tight curve",
    }
)
def publish_panel(warehouse: Warehouse, args: Args) -> DataFrame:
    """Write the signal panel."""
    return curve_build.publish_panel(warehouse, args.tight)


@command(
    candidates={
        **FLAG_ARG,
        "help": "also check the raw quotes as if paired without safeguards",
    }
)
def check_curves(warehouse: Warehouse, args: Args) -> DataFrame:
    """Run schema, key and data quality checks on the stored curve tables."""
    quotes_df = (
        read_quotes(warehouse.spark, warehouse.raw_quotes) if args.candidates else None
    )
    return curve_build.check_curves(warehouse, quotes_df)


@command(
    source={"nargs": "+", "help": "Parquet files of quotes; by default the raw folder"}
)
def explain_rejections(warehouse: Warehouse, args: Args) -> DataFrame:
    """Write the quotes excluded from call/put pairs and count all quotes by outcome."""
    quotes_df = read_quotes(warehouse.spark, args.source or warehouse.raw_quotes)
    # ingest_seq is not unique across overlapping pulls, so assign each row a surrogate key.
    quotes_with_id_df = materialize(
        quotes_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    funnel_df = curve_build.build_rejection_funnel(
        warehouse, quotes_with_id_df, "row_id"
    )
    return funnel_df.groupBy("outcome").agg(F.sum("n").alias("n")).orderBy(F.desc("n"))


@command(**BACKFILL_OPTIONS)
def backfill_to_maturities(warehouse: Warehouse, args: Args) -> DataFrame:
    """Run the options pipeline end to end, resuming from the first incomplete stage."""
    return end_to_end.backfill_to_maturities(
        warehouse, *_read_quotes_and_tickers(warehouse.spark, args), *args.years
    )


@command(since={**DATE_ARG, "default": coverage.COVERAGE_SINCE})
def load_coverage(warehouse: Warehouse, args: Args) -> DataFrame:
    """Show date coverage and quote counts per underlying in the raw folder."""
    quotes_df = read_quotes(warehouse.spark, warehouse.raw_quotes)
    return coverage.load_coverage(quotes_df, args.since).orderBy(
        F.desc("n"), "stocks_id"
    )


@command()
def count_quotes(warehouse: Warehouse, args: Args) -> DataFrame:
    """Count the quotes in the raw folder, in total and per symbol."""
    counts_df = coverage.quote_row_counts(
        read_quotes(warehouse.spark, warehouse.raw_quotes)
    )
    return counts_df.orderBy(F.desc("n"), "symbol")


@command()
def missing_ranges(warehouse: Warehouse, args: Args) -> DataFrame:
    """Show the date ranges that failed according to the ledger and were never loaded."""
    return ledger.ledger_missing_ranges(quote_ingest.read_ledger(warehouse)).orderBy(
        "symbol", "range_start"
    )


@command(
    **BAR_DELIVERY_OPTIONS,
    columns={"nargs": "+", "help": "land only these columns, under their exact names"},
    strict={**FLAG_ARG, "help": "a file that lacks one of the columns is an error"},
)
def ingest_bars(warehouse: Warehouse, args: Args) -> DataFrame:
    """Ingest minute bars for the given tickers, writing one output per trading day."""
    bar_columns = BarColumns(args.columns, args.strict)
    return bar_ingest.ingest_bars(
        warehouse, *_load_bar_delivery_args(warehouse.spark, args), bar_columns
    ).orderBy("file_date")


@command(
    **BAR_FILE_OPTIONS,
    **OVERWRITE_OPTIONS,
    **PROFILE_OPTIONS,
    **INTERVAL_OPTIONS,
    end={**DATE_ARG, "help": "the last day that is complete"},
)
def daily_vol(warehouse: Warehouse, args: Args) -> DataFrame:
    """Compute realized volatility, writing one output per trade date."""
    profile = PROFILES[args.profile]
    return realized_vol.build_daily(
        warehouse, args.bars, profile, args.overwrite, args.intervals, args.end
    )


@command(
    **PROFILE_OPTIONS,
    **INTERVAL_OPTIONS,
    buckets={"type": int, "help": "for a new table of closes; by default one per core"},
)
def vol_from_closes(warehouse: Warehouse, args: Args) -> DataFrame:
    """Bucket newly ingested closes and rebuild one volatility profile from all closes without a shuffle."""
    closes_df = realized_vol.land_closes(warehouse, args.buckets).read()
    return realized_vol.store_days(
        warehouse, closes_df, PROFILES[args.profile], args.intervals
    )


@command(
    **BAR_FILE_OPTIONS, profile={"choices": PROFILES, "default": CLOCK_SUM_GATED.name}
)
def vol_table(warehouse: Warehouse, args: Args) -> DataFrame:
    """Write realized volatility as a single sorted table."""
    return realized_vol.build_ordered_table(
        warehouse, args.bars, PROFILES[args.profile]
    )


@command(
    **BAR_FILE_OPTIONS,
    **OVERWRITE_OPTIONS,
    redo_late={
        **FLAG_ARG,
        "help": "recompute finished days with a new or changed file",
    },
)
def pending_vol(warehouse: Warehouse, args: Args) -> DataFrame:
    """Write realized volatility for daily files that have no output yet, isolating bad files."""
    run = realized_vol.build_pending(
        warehouse, args.bars, args.overwrite, redo_late=args.redo_late
    )
    return run_status.tally_files(run.report)


@command(
    **BAR_FILE_OPTIONS,
    **PROFILE_OPTIONS,
    late={"required": True, "nargs": "+", "help": "those of the files that came late"},
)
def correct_vol(warehouse: Warehouse, args: Args) -> DataFrame:
    """Recompute stored realized volatility for the symbols and dates affected by late-arriving bars."""
    bars_df, late_bars_df = (
        read_bar_closes(warehouse.spark, paths) for paths in (args.bars, args.late)
    )
    corrected_df = realized_vol.correct_late_bars(
        warehouse, bars_df, normalize_bars(late_bars_df), PROFILES[args.profile]
    )
    return corrected_df.where("n_late > 0")


@command(**BAR_DELIVERY_OPTIONS)
def flat_files_to_vol(warehouse: Warehouse, args: Args) -> DataFrame:
    """Run the bar pipeline end to end, processing only days with missing output."""
    return end_to_end.flat_files_to_realized_vol(
        warehouse, *_load_bar_delivery_args(warehouse.spark, args)
    )


@command(**BAR_DELIVERY_OPTIONS)
def land_full_bars(warehouse: Warehouse, args: Args) -> DataFrame:
    """Ingest minute bars with all columns for the given tickers and profile each column by day."""
    bars_df = full_landing.land_full_bars(
        warehouse, *_load_bar_delivery_args(warehouse.spark, args)
    )
    return column_profile(bars_df).orderBy("feed_date", "column_name")


@command(
    date={**DATE_ARG, "required": True},
    quotes={"help": "Parquet files of received quotes; by default inbox/quotes"},
    bars={"help": "pattern of daily bar files; by default inbox/bars/*"},
)
def nightly_update(warehouse: Warehouse, args: Args) -> DataFrame:
    """Ingest new quotes and daily bar files, then publish the nightly implied-minus-realized signal."""
    return nightly.nightly_update(warehouse, args.date, args.quotes, args.bars)


@command(job={"required": True, "choices": STREAMING_JOBS}, **STREAMING_OPTIONS)
def stream(warehouse: Warehouse, args: Args) -> DataFrame:
    """Run a streaming job over quotes or bars, resuming from its checkpoint."""
    return _run_stream(STREAMING_JOBS[args.job](warehouse), args)


@command(
    listing={"required": True, "help": "Parquet table of the files' headers"},
    **TICKER_OPTIONS,
    **CALENDAR_OPTIONS,
    **STREAMING_OPTIONS,
)
def stream_bar_lines(warehouse: Warehouse, args: Args) -> DataFrame:
    """Ingest bars for the given tickers from a stream of vendor file lines."""
    spark = warehouse.spark
    listing_df = scan_parquet(spark, args.listing, schemas.BAR_FILES)
    tickers_df = read_reference_list(spark, args.tickers)
    trading_days_df = trading_days(_read_holidays(spark, args), args.start, args.end)
    return _run_stream(
        BarIngest(warehouse, listing_df, tickers_df, trading_days_df), args
    )


@command(
    name={
        "required": True,
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    tables={"required": True, "help": "the folder of input tables"},
)
def query(warehouse: Warehouse, args: Args) -> DataFrame:
    """Run a predefined query and write its result to results/NAME."""
    return write_table(
        all_queries()[args.name](warehouse.spark, args.tables),
        warehouse.path("results"),
        args.name,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="volmill", description="Volatility analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--root", required=True, help="the data root")
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand using ``spark`` or a new session and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("volmill").setLevel(logging.INFO)
    try:
        result_df = args.run(
            Warehouse(spark or build_session(local_cores=args.local), args.root), args
        )
    except (FileNotFoundError, ValueError) as error:
        print(f"volmill: {error}", file=sys.stderr)
        return 1
    result_df.show(args.show, truncate=False)
    return 0
