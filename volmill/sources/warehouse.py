"""Warehouse layout: the location and partitioning of each table under a data root."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from volmill import schemas
from volmill.operators.bar_lines import STANDARD_COLUMNS, BarColumns
from volmill.sources.minute_closes import MinuteCloses
from volmill.sources.quote_inventory import QuoteInventory
from volmill.sources.scratch import create_scratch_folder
from volmill.sources.tables import DatedTable

# Schemas and keys of the curated curve tables, in build order.
CURVE_TABLES = {
    "pairs": (schemas.PAIRS, schemas.STRIKE_KEY),
    "atm": (schemas.ATM, schemas.CURVE_KEY),
    "smile_slope": (schemas.SMILE_SLOPE, schemas.CURVE_KEY),
    "curve_headers": (schemas.CURVE_HEADERS, schemas.CURVE_KEY),
}


@dataclass(frozen=True)
class Warehouse:
    """A data root. Jobs write only to explicitly named tables under it."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, *parts: str) -> str:
        """Build a path under the root."""
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw_quotes(self) -> str:
        """The folder of raw quotes from which curves are built."""
        return self.path("raw", "quotes")

    def quote_inventory(self) -> QuoteInventory:
        """Return the inventory of the files in ``raw_quotes``."""
        return QuoteInventory(
            self.spark, self.raw_quotes, self.path("inventories", "raw_quotes")
        )

    def by_day(
        self,
        name: str,
        schema: StructType,
        date_column: str,
        sort_by: Sequence[str] = (),
    ) -> DatedTable:
        """Return the table at ``name`` under the root, partitioned by day."""
        return DatedTable(
            self.spark, self.path(name), schema, date_column, sort_by=sort_by
        )

    def by_month(
        self,
        name: str,
        schema: StructType,
        date_column: str,
        sort_by: Sequence[str] = (),
    ) -> DatedTable:
        """Return the table at ``name`` under the root, partitioned by month."""
        return DatedTable(
            self.spark,
            self.path(name),
            schema,
            date_column,
            monthly=True,
            sort_by=sort_by,
        )

    def curve_table(self, name: str) -> DatedTable:
        """Return one of ``CURVE_TABLES``. Monthly partitions allow overwriting a year and keep late updates small."""
        return self.by_month(
            f"curated/{name}", CURVE_TABLES[name][0], "c_date", ["stocks_id"]
        )

    def merged_quotes(self) -> DatedTable:
        """Return the table of deduplicated quotes and their provenance."""
        return self.by_month("merged/quotes", schemas.MERGED_QUOTES, "c_date")

    def bars(self, columns: BarColumns = STANDARD_COLUMNS) -> DatedTable:
        """Return the table of landed minute bars, partitioned by file date. Each column subset has its own table."""
        suffix = (
            ""
            if columns.requested is None
            else "_" + "+".join(quote(name, "") for name in columns.header_names())
        )
        return self.by_day(
            f"raw/bars{suffix}", columns.schema(), "file_date", ["ticker"]
        )

    def minute_closes(self, n_buckets: int | None = None) -> MinuteCloses:
        """Return the bucketed table of minute closes derived from the landed bars."""
        return MinuteCloses(
            self.spark, self.path("curated", "minute_closes"), n_buckets
        )

    def realized_vol(self, profile_name: str) -> DatedTable:
        """Return the daily realized volatility table for the given profile."""
        return self.by_day(
            f"curated/rv_{profile_name}",
            schemas.REALIZED_VOL,
            "trade_date",
            ["symbol", "k"],
        )
