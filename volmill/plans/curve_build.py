"""Jobs that build, update and validate the curated curve tables and publish their downstream outputs."""

import json
import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.operators import curves, term_structure
from volmill.operators.calendar import within_years
from volmill.operators.dedup import union_by_name
from volmill.operators.pairs import DEFAULT_THRESHOLDS, option_pairs, quote_outcomes
from volmill.operators.table_checks import (
    WriteAudit,
    count_candidate_pair_violations,
    count_table_violations,
)
from volmill.schemas import CURVE_KEY, CHECK_RESULTS, MATURITIES
from volmill.sources import files
from volmill.sources.file_sets import FileSet
from volmill.sources.scratch import materialize
from volmill.sources.tables import DatedTable, Day, distinct_days, write_table
from volmill.sources.values import create_local_dataframe
from volmill.sources.warehouse import CURVE_TABLES, Warehouse

log = logging.getLogger(__name__)

# Maps each curated table to its transform and its input tables.
STAGES: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "pairs": (option_pairs, ("quotes",)),
    "atm": (curves.atm_vol, ("pairs",)),
    "smile_slope": (curves.smile_slope, ("pairs",)),
    "curve_headers": (curves.curve_headers, ("atm", "smile_slope")),
}


def _month_partitions(table: DatedTable, years: range | None) -> set[Day]:
    if years is None:
        return table.periods()
    return {date(year, month, 1) for year in years for month in range(1, 13)}


def read_curated(
    warehouse: Warehouse, name: str, years: range | None = None
) -> DataFrame:
    """Read a curated curve table, optionally limited to ``years``."""
    table = warehouse.curve_table(name)
    return table.read_periods(_month_partitions(table, years))


def has_raw_quotes(warehouse: Warehouse) -> bool:
    """Return whether the raw quotes directory contains any Parquet file."""
    return bool(FileSet(warehouse.spark, warehouse.raw_quotes, "*.parquet"))


def raw_quotes(warehouse: Warehouse, years: range | None = None) -> DataFrame:
    """Read the raw quotes for ``years``, using the file inventory to prune files from other years.

    Raises if a file that may contain those years is unreadable or is missing a required column.
    """
    inventory = warehouse.quote_inventory()
    inventory.refresh(retry_unreadable=True)
    inventory.require_sound(years=years)
    return inventory.read_years(years)


def _audit_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path("reports", "curve_writes", f"{name}.json")


def read_write_audits(warehouse: Warehouse) -> DataFrame:
    """Read the row counts and per-rule violation counts recorded during each table's latest build."""
    spark = warehouse.spark
    audit_paths = {name: _audit_path(warehouse, name) for name in STAGES}
    audit_json = {
        name: files.read_text(spark, path)
        for name, path in audit_paths.items()
        if files.exists(spark, path)
    }
    return create_local_dataframe(
        spark,
        [
            (name, *finding)
            for name, text in audit_json.items()
            for finding in json.loads(text)
        ],
        CHECK_RESULTS,
    )


def build_table(
    warehouse: Warehouse,
    name: str,
    years: range | None = None,
    quotes: DataFrame | None = None,
) -> DataFrame:
    """Rebuild one curve table from its stored inputs, optionally only for ``years``, and return the stored table.

    Pairs are built from ``quotes``, which defaults to the raw quotes. A requested year that produces no rows is
    cleared. Audit metrics are collected during the write and saved for ``read_write_audits``.
    """

    def read_input(source: str) -> DataFrame:
        if source != "quotes":
            return read_curated(warehouse, source, years)
        return (
            raw_quotes(warehouse, years)
            if quotes is None
            else within_years(quotes, years)
        )

    transform, sources = STAGES[name]
    table = warehouse.curve_table(name)
    audit = WriteAudit(DEFAULT_THRESHOLDS if name == "pairs" else None)
    replace(table, watch=audit.watch).replace(
        transform(*map(read_input, sources)), _month_partitions(table, years)
    )
    files.write_text(
        warehouse.spark, _audit_path(warehouse, name), json.dumps(audit.findings())
    )
    for rule, n_rows, n_violations in audit.findings():
        log.log(
            logging.WARNING if n_violations else logging.INFO,
            "%s: %d of %d fail %s",
            name,
            n_violations,
            n_rows,
            rule,
        )
    return table.read()


def build_curves(
    warehouse: Warehouse, years: range | None = None, quotes: DataFrame | None = None
) -> DataFrame:
    """Build all four curve tables, for all years or only for ``years``, and return the stored headers.

    Each stage reads the output of earlier stages. The first failure aborts the build and leaves that output in place.
    """
    for name in STAGES:
        result = build_table(warehouse, name, years, quotes)
    return result


def update_curves(
    warehouse: Warehouse, quotes: DataFrame, new_quotes: DataFrame
) -> DataFrame:
    """Recompute the curves affected by ``new_quotes`` from all of ``quotes`` and upsert them into all four tables.

    Returns the stored headers with the ``action`` taken: 'inserted', 'refreshed' or 'kept'. An affected curve
    that no longer has a pair is deleted. Only the month partitions of affected curves are rewritten.
    """
    key = list(CURVE_KEY)
    headers = warehouse.curve_table("curve_headers")
    incoming_keys = new_quotes.select(key).dropna()
    days = distinct_days(incoming_keys, "c_date")
    existing_keys = headers.read(days).selectExpr(*key, "'refreshed' AS action")
    actions = materialize(
        incoming_keys.distinct()
        .join(existing_keys, key, "left")
        .fillna({"action": "inserted"})
    )
    affected_keys = actions.select(key)

    stage_inputs = {
        "quotes": quotes.where(F.col("c_date").isin(days)).join(
            affected_keys, key, "left_semi"
        )
    }
    for name, (transform, sources) in STAGES.items():
        table = warehouse.curve_table(name)
        table.upsert(
            transform(*(stage_inputs[source] for source in sources)),
            affected_keys,
            days,
        )
        stage_inputs[name] = table.read(days).join(affected_keys, key, "left_semi")
    return headers.read().join(actions, key, "left").fillna({"action": "kept"})


def _maturities_table_name(years: range | None) -> str:
    return (
        "front_maturities"
        if years is None
        else f"front_maturities_{years[0]}-{years[-1]}"
    )


def publish_maturities(warehouse: Warehouse, years: range | None = None) -> DataFrame:
    """Write the maturity ladder of the stored atm table, partitioned by rank and sorted by date and underlying."""
    ladder = term_structure.front_maturities(read_curated(warehouse, "atm", years))
    sort_cols = ["maturity_rank", "c_date", "stocks_id"]
    return write_table(
        ladder,
        warehouse.path("matrix"),
        _maturities_table_name(years),
        ["maturity_rank"],
        sort_cols,
    )


def read_maturities(warehouse: Warehouse, years: range | None = None) -> DataFrame:
    """Read the maturity ladder that ``publish_maturities`` wrote for ``years``."""
    return warehouse.spark.read.schema(MATURITIES).parquet(
        warehouse.path("matrix", _maturities_table_name(years))
    )


def publish_panel(
    warehouse: Warehouse,
    tight: float = curves.TIGHT_SPREAD,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Write the signal panel for ``pairs`` (default: the stored pairs): every header, with a tight-spread flag."""
    panel = curves.atm_panel(
        read_curated(warehouse, "pairs") if pairs is None else pairs, tight
    )
    return write_table(panel, warehouse.path("signals"), "atm_panel")


def _require_declared_schema(table: DatedTable) -> None:
    if not table.periods():
        return
    actual_dtypes = (
        table.spark.read.parquet(table.path, mergeSchema=True).drop("month").dtypes
    )
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in table.schema
    ]
    if actual_dtypes != expected_dtypes:
        raise ValueError(
            f"{table.path} has the columns {actual_dtypes}, but {expected_dtypes} are declared"
        )


def check_curves(warehouse: Warehouse, quotes: DataFrame | None = None) -> DataFrame:
    """Count key and quality gate violations in the stored tables; raise if one does not match its declared schema.

    With ``quotes``, the 'candidates' rows report the violations from pairing them without deduplication or gates.
    """
    findings = (
        {}
        if quotes is None
        else {"candidates": count_candidate_pair_violations(quotes)}
    )
    for name, (_, key) in CURVE_TABLES.items():
        table = warehouse.curve_table(name)
        _require_declared_schema(table)
        findings[name] = count_table_violations(
            table.read(), key, DEFAULT_THRESHOLDS if name == "pairs" else None
        )
    return union_by_name(
        [
            counts.select(F.lit(name).alias("table_name"), "*")
            for name, counts in findings.items()
        ]
    )


def build_rejection_funnel(
    warehouse: Warehouse, quotes: DataFrame, unique_id: str = "ingest_seq"
) -> DataFrame:
    """Write every unpaired quote with its rejection reason, and return quote counts by underlying and outcome."""
    rejected = quote_outcomes(quotes, unique_id=unique_id).where("outcome <> 'paired'")
    reject_counts = (
        write_table(rejected, warehouse.path("rejected"), "quotes")
        .groupBy("stocks_id", "outcome")
        .count()
    )
    # Count every quote as paired, then subtract the rejected ones, so pairing runs only once.
    partial_counts = [
        quotes.selectExpr("stocks_id", "'paired' AS outcome", "1L AS n"),
        reject_counts.selectExpr(
            "stocks_id", "stack(2, outcome, count, 'paired', -count) AS (outcome, n)"
        ),
    ]
    return (
        union_by_name(partial_counts)
        .groupBy("stocks_id", "outcome")
        .agg(F.sum("n").alias("n"))
        .where("n > 0")
    )
