"""Ingest an external loader's files or vendor responses into the raw folder that curves are built from."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.operators.dedup import first_per_key
from volmill.operators.responses import deduplicate_and_filter_objects, parse_responses
from volmill.plans import curve_build, quote_ingest
from volmill.plans.reports import write_outcomes
from volmill.schemas import QUOTE_KEY
from volmill.session import batched_listing
from volmill.sources import files
from volmill.sources.quote_files import KNOWN_COLUMNS
from volmill.sources.quote_inventory import CHANGE_TYPES, QuoteInventory
from volmill.sources.quote_paths import ingest_seq_from_position
from volmill.sources.scratch import ScratchSpace, materialize
from volmill.sources.tables import COMPRESSION, write_folders, write_table
from volmill.sources.warehouse import Warehouse

# Number of ``ingest_seq`` values reserved for the records of each response.
ITEMS_PER_RESPONSE = 2**24


def _folder_partition_name(warehouse: Warehouse, folder: str) -> str:
    return f"adopted={hashlib.sha256(files.qualify_path(warehouse.spark, folder).encode()).hexdigest()[:16]}"


def folder_inventory(warehouse: Warehouse, folder: str) -> QuoteInventory:
    """Return the warehouse's inventory of the top-level Parquet files in a loader's folder."""
    inventory_path = warehouse.path(
        "inventories", _folder_partition_name(warehouse, folder)
    )
    return QuoteInventory(
        warehouse.spark, f"{files.literal(folder)}/*.parquet", inventory_path
    )


def adopt_raw_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Import deduplicated quotes from a loader's folder into the raw folder, and build the curves.

    These files record no ingestion order, so deduplication keeps each quote's first row in the oldest file. That row
    is stored and returned with its ``file_no``, ``row_no``, ``n_copies`` and the symbol from the file name.
    Source files are not modified. A rerun preserves the order of known files and puts new files after them.
    Unreadable files are skipped and listed in ``reports/adoptions``.
    """
    inventory = folder_inventory(warehouse, folder)
    name = _folder_partition_name(warehouse, folder)
    write_outcomes(
        inventory.refresh(retry_unreadable=True),
        warehouse.path("reports", "adoptions"),
        name,
        CHANGE_TYPES,
    )
    quotes = inventory.read().select(
        ingest_seq_from_position().alias("ingest_seq"),
        "file_no",
        "row_no",
        *KNOWN_COLUMNS.names,
    )
    deduplicated = first_per_key(
        quotes, QUOTE_KEY, ["ingest_seq"], n_copies=F.count("*")
    ).withColumn("year", F.year("c_date"))
    # Partition by year so that a later single-year build can skip the other years' files.
    stored = write_table(
        deduplicated.hint("rebalance", "year"), warehouse.raw_quotes, name, ["year"]
    )
    curve_build.build_curves(
        warehouse, quotes=None if curve_build.has_raw_quotes(warehouse) else stored
    )
    return stored.drop("year")


def pull_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    delta: tuple[float, float] = quote_ingest.BACKFILL_DELTA,
) -> DataFrame:
    """Write a pull's responses to the raw folder by symbol, build the curves, and return the landed quotes.

    All fields beyond the quote columns are preserved and can be read by name, as in ``fields.open_interest.number``.
    Outputs are named after the requested date and delta ranges, so a rerun overwrites them. Failed responses go to
    ``rejected/responses``. ``reports/pulls`` has each symbol's row count, with 'SKIP' if it received no records.
    """
    spark, (start, end) = (
        warehouse.spark,
        responses.agg(F.min("chunk_start"), F.max("chunk_end")).first(),
    )
    name = f"pull={start}_{end}_delta{delta[0]}-{delta[1]}_responses"
    path = f"{warehouse.raw_quotes}/{name}"
    options = {"compression": COMPRESSION, "partitionOverwriteMode": "dynamic"}
    with ScratchSpace(spark) as scratch:
        parsed = scratch.table(
            parse_responses(quote_ingest.spread(responses), keep_unknown=True)
        )
        quote_ingest.report_rejected_responses(warehouse, parsed)
        ingest_seq_expr = f"try_add(try_multiply(response_id, {ITEMS_PER_RESPONSE}), item_no) AS ingest_seq"
        deduplicated = deduplicate_and_filter_objects(
            parsed.where("item_no IS NOT NULL"), delta
        ).selectExpr("*", ingest_seq_expr)
        write_folders(
            deduplicated,
            path,
            "overwrite",
            ["symbol"],
            ["response_id", "item_no"],
            **options,
        )

        # Spark writes empty and null symbols to the same partition. Only an empty one can be requested, so restore it.
        with batched_listing(spark):
            stored = (
                spark.read.schema(deduplicated.schema)
                .parquet(path)
                .fillna({"symbol": ""})
            )
        requested = materialize(
            parsed.groupBy("symbol").agg(
                F.expr("IF(count(item_no) > 0, 'OK', 'SKIP') AS status")
            )
        )
        landed = stored.join(
            requested.where("status = 'OK'"), "symbol", "left_semi"
        ).select(*deduplicated.columns)
        report = requested.join(
            landed.groupBy("symbol").agg(F.count("*").alias("nrows")), "symbol", "left"
        ).fillna(0)
        write_outcomes(
            report,
            warehouse.path("reports", "pulls"),
            name,
            ("OK", "SKIP"),
            rows=F.sum("nrows"),
        )
    curve_build.build_curves(
        warehouse, quotes=None if curve_build.has_raw_quotes(warehouse) else landed
    )
    return landed
