"""Option quote ingestion: single pulls, multi-year backfills, raw vendor responses and the load ledger."""

import hashlib
import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill import schemas
from volmill.functions import exactly
from volmill.operators.dedup import (
    combine_symbols,
    dedup_quotes,
    union_by_name,
    anti_join_on_keys,
)
from volmill.operators.gathering import gather_by_symbol, gather_curves, part_sizes
from volmill.operators.open_columns import pack_extra_columns, unpack_extra_columns
from volmill.operators.pulls import Pull, extract_chain, extract_deduplicated_quotes
from volmill.operators.responses import (
    REQUEST_COLUMNS,
    deduplicate_and_filter_quotes,
    parse_responses,
)
from volmill.operators.universe import symbol_universe
from volmill.plans.reports import write_outcomes
from volmill.session import (
    MAX_CONCURRENT_WRITERS_CONF,
    batched_listing,
    temporary_setting,
)
from volmill.sources import files
from volmill.sources.file_sets import FileSet, file_path
from volmill.sources.pull_outputs import PullOutput
from volmill.sources.scratch import ScratchSpace, materialize
from volmill.sources.tables import (
    COMPRESSION,
    PAGE_CHECKSUM_OPTIONS,
    append_new_rows,
    distinct_days,
    read_table,
    write_table,
)
from volmill.sources.values import create_local_dataframe
from volmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The backfill delta range spans both sides of ATM, so that calls and puts share strikes and can be paired.
BACKFILL_YEARS = (2006, 2025)
BACKFILL_DTE = (0, 520)
BACKFILL_DELTA = (0.2, 0.8)


@dataclass(frozen=True)
class LandedPull:
    """The result of a pull. ``quotes`` covers the listed symbols; ``report`` has row and byte counts per symbol."""

    per_symbol: PullOutput
    combined: PullOutput | None
    quotes: DataFrame
    report: DataFrame


def _universe_id(universe: DataFrame) -> str:
    """Return an order-independent hash of a set of symbols."""
    return universe.selectExpr("hex(coalesce(bit_xor(xxhash64(symbol)), 0))").first()[0]


def _pull_report(
    stored: DataFrame, universe: DataFrame, existing_files: DataFrame | None
) -> DataFrame:
    written_files = stored.groupBy("symbol", file_path(), "_metadata.file_size").count()
    if existing_files is not None:
        written_files = written_files.join(existing_files, "path", "left_anti")
    sizes = written_files.groupBy("symbol").agg(
        F.sum("count").alias("nrows"), F.sum("file_size").alias("bytes")
    )
    return universe.join(sizes, "symbol", "left").selectExpr(
        "symbol",
        "IF(nrows > 0, 'OK', 'SKIP') AS status",
        "coalesce(nrows, 0) AS nrows",
        "coalesce(bytes, 0) AS bytes",
    )


def ingest_quotes(
    warehouse: Warehouse,
    source: DataFrame,
    tickers: DataFrame,
    pull: Pull,
    file_format: str = "parquet",
    combine: bool = False,
) -> LandedPull:
    """Write the first occurrence of each quote that ``pull`` selects from ``source``, one output per listed symbol.

    All source columns are preserved. A symbol that is unlisted, or skipped because it has no rows, keeps its data from
    earlier runs. ``combine`` adds a single output for the whole list, deduplicated across tickers. That output is
    stored outside the raw folder, so that the curve build never reads a quote twice.
    """
    spark = warehouse.spark
    reports_dir = warehouse.path("reports", "pulls")
    universe = materialize(symbol_universe(tickers, "options"))
    extracted = unpack_extra_columns(
        extract_deduplicated_quotes(
            pack_extra_columns(source, schemas.QUOTES.names), universe, pull
        )
    )
    per_symbol = PullOutput(
        spark, warehouse.raw_quotes, pull, file_format, extracted.schema
    )
    existing_files = (
        materialize(FileSet(spark, per_symbol.path).listing())
        if per_symbol.is_started()
        else None
    )
    per_symbol.replace_symbols(extracted)

    stored = per_symbol.read()
    outcomes = _pull_report(stored, universe, existing_files)
    n_rows = write_outcomes(
        outcomes, reports_dir, per_symbol.name, ("OK", "SKIP"), rows=F.sum("nrows")
    )["rows"]
    report = read_table(spark, reports_dir, per_symbol.name, outcomes.schema)
    landed = stored.join(report.where("nrows > 0"), "symbol", "left_semi").select(
        *map(exactly, stored.columns)
    )

    combined = (
        replace(
            per_symbol,
            folder=warehouse.path("combined", f"list={_universe_id(universe)}"),
        )
        if combine
        else None
    )
    if combined and (n_rows or combined.is_started()):
        combined.replace_whole(
            unpack_extra_columns(
                combine_symbols(pack_extra_columns(landed, schemas.QUOTES.names))
            )
        )
    return LandedPull(per_symbol, combined, landed, report)


def yearly_outputs(
    warehouse: Warehouse, first_year: int, last_year: int
) -> dict[int, PullOutput]:
    """Return the backfill's outputs, keyed by year."""
    if first_year > last_year:
        raise ValueError("The first year lies after the last")
    pulls = (
        Pull(date(year, 1, 1), date(year, 12, 31), BACKFILL_DTE, BACKFILL_DELTA)
        for year in range(first_year, last_year + 1)
    )
    return {
        pull.start.year: PullOutput(warehouse.spark, warehouse.raw_quotes, pull)
        for pull in pulls
    }


def backfill_quotes(
    warehouse: Warehouse,
    source: DataFrame,
    tickers: DataFrame,
    first_year: int,
    last_year: int,
    overwrite: bool = False,
) -> None:
    """Ingest one pull per calendar year, skipping symbols already completed for that year unless ``overwrite`` is set.

    Each ticker list is stored once, and each year records the lists whose files are all committed, so extending a
    list ingests only its new symbols. The source is scanned once, regardless of its layout: rows for the pending
    years are staged in a table partitioned by year, and each year is loaded from its own partition.
    """
    spark = warehouse.spark
    outputs = yearly_outputs(warehouse, first_year, last_year)
    universe = materialize(symbol_universe(tickers, "options"))
    list_id = _universe_id(universe)
    lists_dir = warehouse.path("_progress", "ticker_lists")
    finished_lists = {
        year: set(() if overwrite else output.finished_lists())
        for year, output in outputs.items()
    }
    pending_years = [year for year in outputs if list_id not in finished_lists[year]]
    if not pending_years:
        return
    if not files.has_marker(spark, f"{lists_dir}/{list_id}"):
        write_table(universe, lists_dir, list_id)
        files.write_marker(spark, f"{lists_dir}/{list_id}")

    def get_missing_symbols(list_ids: set[str]) -> DataFrame:
        if not list_ids:
            return universe
        finished_symbols = spark.read.schema(universe.schema).parquet(
            *(f"{lists_dir}/{finished_id}" for finished_id in list_ids)
        )
        return universe.join(finished_symbols, "symbol", "left_anti")

    pending_pull = replace(
        outputs[pending_years[0]].pull, end=outputs[pending_years[-1]].pull.end
    )
    pending_symbols = get_missing_symbols(
        set.intersection(*(finished_lists[year] for year in pending_years))
    )
    selected = extract_chain(
        pack_extra_columns(source, schemas.QUOTES.names), pending_symbols, pending_pull
    ).withColumn("year", F.year("c_date"))
    with ScratchSpace(spark) as scratch:
        # Allow one concurrent writer per year so that tasks do not have to sort their input.
        with temporary_setting(
            spark, MAX_CONCURRENT_WRITERS_CONF, str(len(pending_years) + 1)
        ):
            staged = scratch.table(
                selected.where(F.col("year").isin(pending_years)), partition_by=["year"]
            )
        partition_stats = part_sizes(staged, "year")
        for year in pending_years:
            log.info("Backfill of %d started", year)
            output = outputs[year]
            if year in partition_stats:
                quotes, missing_symbols = staged.where(F.col("year") == year).drop(
                    "year"
                ), get_missing_symbols(finished_lists[year])
                n_rows, is_skewed = partition_stats[year]
                repartition_fn = (
                    gather_curves
                    if is_skewed
                    else partial(gather_by_symbol, n_rows=n_rows)
                )
                extracted = unpack_extra_columns(
                    extract_deduplicated_quotes(
                        quotes, missing_symbols, output.pull, repartition_fn
                    )
                )
                output.replace_symbols(extracted, in_symbol_order=not is_skewed)
            output.finish(list_id)
            log.info("Backfill of %d finished", year)


def backfill_version(warehouse: Warehouse, first_year: int, last_year: int) -> str:
    """Return a hash of the backfill's state, which changes whenever a run completes one of its years."""
    markers = [
        output.finished_lists()
        for output in yearly_outputs(warehouse, first_year, last_year).values()
    ]
    return hashlib.sha256(json.dumps(markers).encode()).hexdigest()[:16]


def backfilled_quotes(
    warehouse: Warehouse, first_year: int, last_year: int
) -> DataFrame:
    """Read the quotes backfilled for these years, excluding those from other pulls."""
    # Declare ``pull`` in the schema, or Spark would infer its type again for every symbol partition.
    schema = schemas.columns(schemas.QUOTES, pull=schemas.TEXT)
    reader = warehouse.spark.read.schema(schema).options(
        basePath=warehouse.raw_quotes, **PAGE_CHECKSUM_OPTIONS
    )
    with batched_listing(warehouse.spark):
        return reader.parquet(
            *(
                output.path
                for output in yearly_outputs(warehouse, first_year, last_year).values()
            )
        )


def backfill_summary(
    warehouse: Warehouse, tickers: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Summarize a completed backfill by year and listed symbol, including combinations with no rows."""
    universe = symbol_universe(tickers, "options")
    stats = (
        backfilled_quotes(warehouse, first_year, last_year)
        .groupBy(F.year("c_date").alias("year"), "symbol")
        .agg(
            F.count("*").alias("n"),
            F.min("c_date").alias("min_d"),
            F.max("c_date").alias("max_d"),
        )
    )
    expected = universe.withColumn(
        "year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    )
    return expected.join(stats, ["year", "symbol"], "left").selectExpr(
        "year",
        "symbol",
        "IF(n > 0, 'OK', 'SKIP') AS status",
        "coalesce(n, 0) AS n_rows",
        "min_d",
        "max_d",
    )


def spread(responses: DataFrame) -> DataFrame:
    """Repartition input that has few partitions: JSON compresses so well that a few splits can be slow to parse."""
    cores = responses.sparkSession.sparkContext.defaultParallelism
    return (
        responses.repartition(cores, "response_id")
        if responses.rdd.getNumPartitions() <= cores
        else responses
    )


def report_rejected_responses(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Append invalid responses and their rejection reasons to ``rejected/responses``."""
    failures = parsed.where("reason IS NOT NULL").select(
        "response_id", *REQUEST_COLUMNS, "reason"
    )
    n_failed = append_new_rows(
        failures, warehouse.path("rejected", "responses"), "response_id"
    ).count()
    log.info("%d unusable responses are listed in rejected/responses", n_failed)


def land_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Write quotes from valid responses to one typed table, and record invalid responses with their rejection reason.

    Each delivery is appended to both tables, skipping responses that they already contain.
    """
    parsed = materialize(parse_responses(spread(responses)))
    report_rejected_responses(warehouse, parsed)
    quotes = parsed.where("item_no IS NOT NULL").select(*schemas.RESPONSE_QUOTES.names)
    return append_new_rows(
        quotes, warehouse.path("raw", "response_quotes"), "response_id"
    )


def initialize_merged_quotes(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Initialize the merged quote table with the first occurrence of each landed quote."""
    deduplicated = dedup_quotes(
        quotes.select("ingest_seq", *schemas.QUOTE_FIELDS.names)
    )
    _insert_new_quotes(warehouse, deduplicated, "landed")


def merge_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    delta: tuple[float, float] = BACKFILL_DELTA,
) -> DataFrame:
    """Insert the fetched quotes that are missing from the merged table, and return that table.

    The merge is append-only and idempotent: an interrupted run cannot lose rows, and a replay adds no duplicates.
    """
    fetched = parse_responses(spread(responses)).where("item_no IS NOT NULL")
    deduplicated = deduplicate_and_filter_quotes(
        fetched.select("response_id", "item_no", *schemas.QUOTE_FIELDS.names), delta
    )
    _insert_new_quotes(warehouse, deduplicated, "response")
    return warehouse.merged_quotes().read()


def _insert_new_quotes(warehouse: Warehouse, quotes: DataFrame, origin: str) -> None:
    table = warehouse.merged_quotes()
    if table.periods():
        quotes = materialize(quotes)
        quotes = anti_join_on_keys(
            quotes, table.read(distinct_days(quotes, "c_date")), schemas.QUOTE_KEY
        )
    table.append(quotes.withColumn("origin", F.lit(origin)))


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Read the load ledger, or return an empty DataFrame if no load has been recorded."""
    spark = warehouse.spark
    path = warehouse.path("ledger")
    if not files.exists(spark, path):
        return create_local_dataframe(spark, [], schemas.LEDGER)
    return spark.read.schema(schemas.LEDGER).parquet(path)


def append_to_ledger(warehouse: Warehouse, entries: DataFrame) -> None:
    """Append rows to the ledger, leaving existing rows unchanged."""
    rows = entries.select(*schemas.LEDGER.names)
    rows.write.parquet(warehouse.path("ledger"), mode="append", compression=COMPRESSION)


def record_pull(
    warehouse: Warehouse, landed: LandedPull, extra: Mapping[str, object] | None = None
) -> DataFrame:
    """Append one ledger row per symbol of a pull, and return those rows as read back from the ledger.

    IDs are hashes of a run UUID and the symbol, so no shared counter is needed. On a collision, all new IDs are
    regenerated. ``extra`` parameters are stored as JSON.
    """
    pull = landed.per_symbol.pull
    constants = {
        "start_date": pull.start.isoformat(),
        "end_date": pull.end.isoformat(),
        "dte_lo": pull.dte[0],
        "dte_hi": pull.dte[1],
        "abs_lo": float(pull.delta[0]),
        "abs_hi": float(pull.delta[1]),
        "params": json.dumps(dict(extra or {})),
    }
    entries = landed.report.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    existing_ids = read_ledger(warehouse).selectExpr("id", "false AS new")
    while True:
        entries = entries.withColumn(
            "id", F.shiftrightunsigned(F.xxhash64(F.lit(uuid.uuid4().hex), "symbol"), 1)
        )
        grouped_ids = union_by_name(
            [existing_ids, entries.selectExpr("id", "true AS new")]
        ).groupBy("id")
        if (
            grouped_ids.agg(F.expr("any(new) AND count(*) > 1 AS clash"))
            .where("clash")
            .isEmpty()
        ):
            break
    append_to_ledger(warehouse, entries.withColumn("created_at", F.current_timestamp()))
    return read_ledger(warehouse).join(entries, "id", "left_semi")
