"""A persistent inventory of raw quote files, which lets jobs skip the files they do not need.

Each file is scanned once, on the executors, when it is new or has changed. After that, its inventory entry provides
its schema and its min/max statistics for dates and underlyings.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volmill.operators.calendar import within_years
from volmill.operators.dedup import union_by_name
from volmill.schemas import DATE, INSTANT, LONG, QUOTE_FIELDS, TEXT, columns
from volmill.sources.file_sets import (
    FILE_IDENTITY_SCHEMA,
    with_file_number,
    find_new_or_changed_files,
)
from volmill.sources.footers import FOOTER_SCHEMA, read_footers, flag_incomplete_reads
from volmill.sources.quote_files import read_listed_quotes
from volmill.sources.scans import parquet_files
from volmill.sources.scratch import ScratchSpace, materialize
from volmill.sources.tables import distinct_days, read_table, write_table

log = logging.getLogger(__name__)

# Columns required by the curve build.
REQUIRED_COLUMNS = tuple(sorted(set(QUOTE_FIELDS.names) - {"option_symbol"}))
FILE_STATS_SCHEMA = columns(
    n_undated=LONG,
    min_d=DATE,
    max_d=DATE,
    n_underlyings=LONG,
    min_id=LONG,
    max_id=LONG,
    last_received=INSTANT,
    checksum=LONG,
)
INVENTORY_SCHEMA = columns(
    FILE_IDENTITY_SCHEMA,
    columns(file_no=LONG),
    FOOTER_SCHEMA,
    FILE_STATS_SCHEMA,
    missing_columns=TEXT,
)
CHANGE_TYPES = ("NEW", "CHANGED", "REMOVED", "UNREADABLE")


def _missing_columns(column_names: Sequence[str]) -> Column:
    """Return a comma-separated list of the given columns that a file is missing, ignoring ASCII case."""
    checks = (
        f"IF(exists(file_columns, own -> own.name RLIKE r'(?i)\\A{name}\\z'), NULL, '{name}')"
        for name in column_names
    )
    return F.expr(
        f"IF(file_columns IS NULL, NULL, concat_ws(',', {', '.join(checks)}))"
    )


def _overlaps_years(years: range | None) -> Column:
    if years is None:
        return F.lit(True)
    return (F.col("min_d") <= date(years[-1], 12, 31)) & (
        F.col("max_d") >= date(years[0], 1, 1)
    )


def _compute_file_stats(footers: DataFrame) -> DataFrame:
    """Compute per-file statistics in one scan, skipping corrupt data. The checksum forces reading all quote columns."""
    quotes = read_listed_quotes(footers.where("n_rows > 0"), skip_damage=True)
    by_underlying = quotes.groupBy("file_no", "stocks_id").agg(
        F.count("*").alias("n_read"),
        F.count_if(F.isnull("c_date")).alias("n_undated"),
        F.min("c_date").alias("min_d"),
        F.max("c_date").alias("max_d"),
        F.max("received_at").alias("last_received"),
        F.bit_xor(F.xxhash64("row_no", *QUOTE_FIELDS.names)).alias("checksum"),
    )
    agg_funcs = {
        "n_read": F.sum,
        "n_undated": F.sum,
        "min_d": F.min,
        "max_d": F.max,
        "last_received": F.max,
    }
    return by_underlying.groupBy("file_no").agg(
        *(
            agg_func(name).alias(name)
            for name, agg_func in (agg_funcs | {"checksum": F.bit_xor}).items()
        ),
        F.count("stocks_id").alias("n_underlyings"),
        F.min("stocks_id").alias("min_id"),
        F.max("stocks_id").alias("max_id"),
    )


def _build_inventory_entries(footers: DataFrame) -> DataFrame:
    with_stats = footers.join(_compute_file_stats(footers), "file_no", "left").fillna(
        {"n_undated": 0, "n_underlyings": 0}
    )
    return (
        flag_incomplete_reads(with_stats)
        .withColumn("missing_columns", _missing_columns(REQUIRED_COLUMNS))
        .select(*INVENTORY_SCHEMA.names)
    )


@dataclass(frozen=True)
class QuoteInventory:
    """An inventory of the Parquet files at or under ``patterns``, stored in ``folder``."""

    spark: SparkSession
    patterns: str | Sequence[str]
    folder: str

    def entries(self) -> DataFrame:
        """Return one row per file as of the last refresh, with its arrival order (``file_no``) and any ``error``."""
        return read_table(self.spark, self.folder, "files", INVENTORY_SCHEMA)

    def refresh(self, retry_unreadable: bool = False) -> DataFrame:
        """Refresh incrementally: scan only files with a new path, size or modification time, and drop removed files.

        Returns each affected ``path`` with a ``status`` from ``CHANGE_TYPES``, plus a ``message`` if it is unreadable.
        A changed file counts as a new delivery, so it is ordered after all earlier ones. Raises if no files are found.
        """
        file_set = parquet_files(self.spark, self.patterns)
        existing_entries = self.entries()
        known_files = (
            existing_entries.where("error IS NULL")
            if retry_unreadable
            else existing_entries
        )
        with ScratchSpace(self.spark) as scratch:
            listing = scratch.table(file_set.listing())
            files_to_scan = with_file_number(
                find_new_or_changed_files(listing, known_files),
                existing_entries.agg(F.max("file_no")).first()[0] or 0,
            )
            new_entries = scratch.table(
                _build_inventory_entries(
                    scratch.table(read_footers(file_set, files_to_scan))
                )
            )
            changes = materialize(self._changes(new_entries, existing_entries, listing))
            if (
                status_counts := changes.groupBy("status")
                .agg(F.count("*"), F.min("path"))
                .collect()
            ):
                write_table(
                    existing_entries.join(changes, "path", "left_anti").unionByName(
                        new_entries
                    ),
                    self.folder,
                    "files",
                )
        for row in status_counts:
            log.log(
                logging.WARNING if row.status == "UNREADABLE" else logging.INFO,
                "%s: %d, such as %s",
                *row,
            )
        return changes

    @staticmethod
    def _changes(
        new_entries: DataFrame, existing_entries: DataFrame, listing: DataFrame
    ) -> DataFrame:
        status_expr = "CASE WHEN error IS NOT NULL THEN 'UNREADABLE' WHEN was_known THEN 'CHANGED' ELSE 'NEW' END AS status"
        upserts = new_entries.join(
            existing_entries.selectExpr("path", "true AS was_known"), "path", "left"
        )
        removed = existing_entries.join(listing, "path", "left_anti").selectExpr(
            "path", "'REMOVED' AS status"
        )
        return union_by_name(
            [upserts.selectExpr("path", status_expr, "error AS message"), removed]
        )

    def require_sound(
        self,
        required_columns: Sequence[str] = REQUIRED_COLUMNS,
        years: range | None = None,
    ) -> None:
        """Raise if any file is unreadable, or if one that may contain quotes for ``years`` lacks a required column."""
        missing_columns_error = F.concat(
            F.lit("it lacks the column(s) "),
            F.nullif(_missing_columns(required_columns), F.lit("")),
        )
        error = F.coalesce(
            "error",
            F.when(
                (F.col("n_rows") > 0) & (F.isnull("min_d") | _overlaps_years(years)),
                missing_columns_error,
            ),
        )
        if (
            first_error := self.entries()
            .agg(F.min(F.concat("path", F.lit(": "), error)))
            .first()[0]
        ):
            raise ValueError(first_error)

    def holding(self, keys: DataFrame) -> DataFrame:
        """Return the entries whose min/max ranges may contain any of the (``stocks_id``, ``c_date``) keys."""
        key_dates = F.lit(distinct_days(keys.dropna(subset="c_date"), "c_date")).cast(
            "array<date>"
        )
        date_ranges = keys.groupBy("stocks_id").agg(
            F.min("c_date").alias("first"), F.max("c_date").alias("last")
        )
        candidates = self.entries().where(
            F.exists(key_dates, lambda day: day.between(F.col("min_d"), F.col("max_d")))
        )
        joined = candidates.join(
            date_ranges, F.col("min_id") == F.col("stocks_id"), "left"
        )
        return joined.where(
            "min_id < max_id OR first <= max_d AND last >= min_d"
        ).select(*INVENTORY_SCHEMA.names)

    def read(self, selected_entries: DataFrame | None = None) -> DataFrame:
        """Read typed quotes, opening only the readable files in ``selected_entries`` (all entries by default)."""
        selected_entries = (
            self.entries() if selected_entries is None else selected_entries
        )
        return read_listed_quotes(
            materialize(selected_entries.where("error IS NULL AND n_rows > 0"))
        )

    def read_years(self, years: range | None) -> DataFrame:
        """Read the quotes for the given years, scanning only the files whose date range overlaps them."""
        return within_years(
            self.read(self.entries().where(_overlaps_years(years))), years
        )
