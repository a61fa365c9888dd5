"""Queries for planning and ingesting option quote pulls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volmill.operators import calendar, dedup, pulls
from volmill.operators.ledger import ledger_ranges
from volmill.operators.responses import get_typed_field
from volmill.operators.universe import FEEDS, symbol_universe
from volmill.plans import curve_build, quote_ingest, raw_folder
from volmill.schemas import (
    CURVE_KEY,
    DOUBLE,
    LONG,
    QUOTES,
    RESPONSE_QUOTES,
    TEXT,
    columns,
)
from volmill.sources import files, quote_files
from volmill.sources.datasets import load
from volmill.sources.scratch import materialize, create_scratch_folder
from volmill.sources.values import create_local_dataframe
from volmill.sources.warehouse import Warehouse

FIRST_QUARTER_PULL = pulls.Pull(date(2025, 1, 1), date(2025, 3, 27))


def _run_pull(
    warehouse: Warehouse, data_dir: str, **options
) -> quote_ingest.LandedPull:
    quotes, watchlist = (
        load(warehouse.spark, data_dir, name) for name in ("option_quotes", "watchlist")
    )
    return quote_ingest.ingest_quotes(
        warehouse,
        quotes.select(*QUOTES.names),
        watchlist,
        FIRST_QUARTER_PULL,
        **options
    )


def load_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each feed's symbol universe from the watchlist."""
    watchlist = load(spark, data_dir, "watchlist")
    return dedup.union_by_name(
        [
            symbol_universe(watchlist, feed).select(F.lit(feed).alias("feed"), "*")
            for feed in FEEDS
        ]
    )


def date_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each date range in the load ledger into request chunks of at most 31 days."""
    chunks = calendar.date_chunks(ledger_ranges(load(spark, data_dir, "ingestions")))
    return chunks.select("id", "chunk_no", "chunk_start", "chunk_end")


def extraction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vendor requests for the first-quarter pull, with the number of quotes matching each."""
    universe = symbol_universe(load(spark, data_dir, "watchlist"), "options")
    return pulls.count_quotes_per_request(
        load(spark, data_dir, "option_quotes"), universe, FIRST_QUARTER_PULL
    )


def extract_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes matching the first-quarter pull's requests, before deduplication."""
    universe = materialize(
        symbol_universe(load(spark, data_dir, "watchlist"), "options")
    )
    quotes = load(spark, data_dir, "option_quotes").select(*QUOTES.names)
    return pulls.extract_chain(quotes, universe, FIRST_QUARTER_PULL)


def dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quotes, keeping the first record delivered for each key."""
    return dedup.dedup_quotes(
        load(spark, data_dir, "option_quotes").select(*QUOTES.names)
    )


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first quarter's short-dated, out-of-the-money option quotes for each watchlist symbol."""
    return _run_pull(Warehouse.temporary(spark), data_dir).quotes


def ingest_quotes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first-quarter pull as CSV files with a header; values must round-trip exactly."""
    return _run_pull(Warehouse.temporary(spark), data_dir, file_format="csv").quotes


def ingest_quotes_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-quarter pull's combined output, deduplicated across tickers."""
    return _run_pull(Warehouse.temporary(spark), data_dir, combine=True).combined.read()


def append_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit rows that the first-quarter pull appends to a copy of the load ledger."""
    warehouse = Warehouse.temporary(spark)
    quote_ingest.append_to_ledger(warehouse, load(spark, data_dir, "ingestions"))
    return quote_ingest.record_pull(warehouse, _run_pull(warehouse, data_dir))


def backfill_quotes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2006 to 2025 and summarize the landed quotes per year and watchlist symbol."""
    quotes = load(spark, data_dir, "option_quotes")
    watchlist = load(spark, data_dir, "watchlist")
    warehouse = Warehouse.temporary(spark)
    quote_ingest.backfill_quotes(
        warehouse, quotes, watchlist, *quote_ingest.BACKFILL_YEARS
    )
    return quote_ingest.backfill_summary(
        warehouse, watchlist, *quote_ingest.BACKFILL_YEARS
    )


def land_quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid vendor responses and land them as typed quotes."""
    return quote_ingest.land_responses(
        Warehouse.temporary(spark), load(spark, data_dir, "quote_responses")
    )


def merge_quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new quotes from vendor responses into the landed quotes and return the result."""
    warehouse = Warehouse.temporary(spark)
    quote_ingest.initialize_merged_quotes(
        warehouse, load(spark, data_dir, "option_quotes")
    )
    return quote_ingest.merge_responses(
        warehouse, load(spark, data_dir, "quote_responses")
    )


def pull_responses_to_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land quotes from vendor responses as input for the curve build, and return them with their extra fields."""
    landed_quotes = raw_folder.pull_responses(
        Warehouse.temporary(spark), load(spark, data_dir, "quote_responses")
    )
    extra_fields = F.map_filter(
        "fields", lambda name, value: (name != "symbol") & value["text"].isNotNull()
    )
    extra_names = F.array_join(F.array_sort(F.map_keys(extra_fields)), ",").alias(
        "extra_columns"
    )
    return landed_quotes.select(
        *RESPONSE_QUOTES.names,
        extra_names,
        get_typed_field("open_interest", LONG),
        get_typed_field("remark", TEXT)
    )
