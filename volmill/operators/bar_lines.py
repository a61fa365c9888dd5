"""Parse lines from the vendor's daily CSV files into typed bars, using each file's own header."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volmill.functions.numeric import parse_double, parse_long
from volmill.functions.text import extract_file_date
from volmill.operators.universe import filter_universe
from volmill.schemas import (
    BARS,
    DATE,
    DOUBLE,
    INSTANT,
    LONG,
    REJECTED_LINES,
    SHORT_BAR_NAMES,
    TEXT,
    columns,
)

# Data types of the known vendor columns. Any other column is kept as a string.
CELL_TYPES = {
    **{field.name: field.dataType for field in BARS},
    **{short: BARS[name].dataType for name, short in SHORT_BAR_NAMES.items()},
    "vw": DOUBLE,
}
PARSERS = {LONG: parse_long, DOUBLE: parse_double, TEXT: lambda cell: cell}
# The last millisecond of the year 9999.
MAX_TIMESTAMP_MS = 253_402_300_799_999


@dataclass(frozen=True)
class BarColumns:
    """The columns to ingest in addition to the ticker.

    Defaults to the standard bar columns, matched by long or short name. If ``requested`` is set, those names
    are matched exactly instead. A missing column is filled with nulls, or invalidates the file if ``strict``.
    """

    requested: Sequence[str] | None = None
    strict: bool = False

    def header_names(self) -> dict[str, tuple[str, ...]]:
        """Map each output column to its accepted header names, in order of preference."""
        if self.requested is None:
            return {"ticker": ("ticker",)} | {
                name: (name, short) for name, short in SHORT_BAR_NAMES.items()
            }
        return {name: (name,) for name in ("ticker", *self.requested)}

    def schema(self) -> StructType:
        """Return the output schema. Requesting the short time column ``t`` also adds the timestamp ``ts_utc``."""
        base = columns(
            file_date=DATE,
            **{name: CELL_TYPES.get(name, TEXT) for name in self.header_names()},
        )
        return columns(base, ts_utc=INSTANT) if "t" in base.names else base


STANDARD_COLUMNS = BarColumns()


def dated_files(listing: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Filter to object keys that exactly match ``YYYY/MM/YYYY-MM-DD.csv.gz`` and add their ``file_date``.

    If ``days`` is given, keep only files whose date appears in its ``trade_date`` column.
    """
    dated = listing.withColumn("file_date", extract_file_date("object_key"))
    daily_files = dated.where(
        F.col("object_key") == F.date_format("file_date", "yyyy/MM/yyyy-MM-dd'.csv.gz'")
    )
    if days is None:
        return daily_files
    return daily_files.join(
        days.selectExpr("trade_date AS file_date"), "file_date", "left_semi"
    )


def _resolve_layout(bar_columns: BarColumns) -> tuple[dict[str, Column], Column]:
    """Build expressions for a header's ``n_cells`` and column ``positions``, and for the file's error, if any."""
    header = F.split("header_line", ",")
    positions = {
        name: F.coalesce(
            *(F.nullifzero(F.array_position(header, alias)) for alias in aliases)
        ).cast("int")
        - 1
        for name, aliases in bar_columns.header_names().items()
    }
    errors = [
        F.col("read_error"),
        F.when(positions["ticker"].isNull(), "no_ticker_col"),
    ]
    if bar_columns.strict:
        errors += [
            F.when(position.isNull(), f"no_{name}_col")
            for name, position in positions.items()
        ]
    return {
        "n_cells": F.array_size(header),
        "positions": F.array(*positions.values()),
    }, F.coalesce(*errors)


def file_layouts(
    files: DataFrame, bar_columns: BarColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Parse each file's header once to get its cell count and the ``positions`` of the selected columns.

    ``message`` holds the error that invalidates the file's date, or null if there is none.
    """
    layout, error = _resolve_layout(bar_columns)
    message = F.min(error).over(Window.partitionBy("file_date"))
    return files.withColumns(layout | {"message": message}).drop(
        "header_line", "read_error"
    )


def _with_layout(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    return lines.join(layouts.where("message IS NULL"), "object_key")


def cell_count(col_name: str) -> Column:
    """Count the comma-separated cells in the named column without splitting it."""
    return F.expr(
        f"octet_length({col_name}) - octet_length(replace({col_name}, ',')) + 1"
    )


def _fits_header() -> Column:
    return (cell_count("line_text") == F.col("n_cells")).eqNullSafe(True)


def rejected_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the lines of valid files that are null or whose cell count differs from the header's."""
    return (
        _with_layout(lines, layouts)
        .where(~_fits_header())
        .select(*REJECTED_LINES.names)
    )


def _with_ticker(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "ticker",
        F.upper(F.split_part("line_text", F.lit(","), F.col("positions")[0] + 1)),
    )


def each_line(blocks: DataFrame) -> DataFrame:
    """Explode each ``block`` into ``line_text`` rows, preserving rows with a null block.

    ``is_sound`` flags the lines whose cell count matches the header's.
    """
    with_counts = blocks.withColumn("n_cells", cell_count("header_line"))
    lines = with_counts.withColumn("line_text", F.explode_outer(F.split("block", "\n")))
    return lines.withColumn("is_sound", _fits_header()).drop("block", "n_cells")


def filter_lines(
    blocks: DataFrame, universe: DataFrame, bar_columns: BarColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Explode blocks, keeping valid lines for tickers in the universe, rejected lines and end-of-file markers.

    The header is parsed once per block. An invalid header is reported as the file's ``read_error``.
    """
    layout, error = _resolve_layout(bar_columns)
    with_layout = blocks.withColumns(layout | {"read_error": error}).where(
        "is_end OR read_error IS NULL"
    )
    listed_tickers = universe.selectExpr("symbol AS ticker", "true AS is_listed")
    flagged_lines = _with_ticker(each_line(with_layout)).join(
        listed_tickers, "ticker", "left"
    )
    return flagged_lines.where("is_listed OR NOT is_sound").drop("is_listed")


def listed_bars(
    lines: DataFrame,
    layouts: DataFrame,
    universe: DataFrame,
    bar_columns: BarColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Return one typed bar for each valid line whose ticker is in the universe."""
    listed_lines = filter_universe(_with_ticker(_with_layout(lines, layouts)), universe)
    return parse_bars(listed_lines.where(_fits_header()), bar_columns)


def parse_bars(valid_lines: DataFrame, bar_columns: BarColumns) -> DataFrame:
    """Parse valid lines that already have ``ticker`` and ``positions``. Invalid numeric values become null."""
    schema = bar_columns.schema()
    value_cols = [
        PARSERS[schema[name].dataType](F.get("cells", F.col("positions")[index])).alias(
            name
        )
        for index, name in enumerate(bar_columns.header_names())
        if name != "ticker"
    ]
    bars = valid_lines.withColumn("cells", F.split("line_text", ",")).select(
        "file_date", "ticker", *value_cols
    )
    if "t" in schema.names:
        return bars.withColumn(
            "ts_utc",
            F.when(F.col("t").between(0, MAX_TIMESTAMP_MS), F.timestamp_millis("t")),
        )
    return bars
