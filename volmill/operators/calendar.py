"""Trading days, request chunks and date ranges."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def on_trading_days(rows: DataFrame, date_col: str, holidays: DataFrame) -> DataFrame:
    """Filter to rows whose ``date_col`` is a weekday and not a ``holiday_date``."""
    holiday_dates = holidays.select(F.col("holiday_date").alias(date_col))
    return (
        rows.where(F.weekday(date_col) < 5)
        .join(holiday_dates, date_col, "left_anti")
        .select(rows.columns)
    )


def trading_days(holidays: DataFrame, start: date, end: date) -> DataFrame:
    """Return the trading days in an inclusive range as ``trade_date``, including early-close days."""
    offsets = holidays.sparkSession.range(max((end - start).days + 1, 0))
    days = offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("trade_date")
    )
    return on_trading_days(days, "trade_date", holidays)


def date_chunks(ranges: DataFrame, chunk_days: int = 31) -> DataFrame:
    """Split each row's inclusive ``start_date`` to ``end_date`` range into contiguous chunks; the last may be shorter.

    Adds ``chunk_no``, ``chunk_start`` and ``chunk_end``. A range that is reversed or has a null bound yields no rows.
    """
    if chunk_days < 1:
        raise ValueError("A chunk needs at least one day")
    span_days = F.datediff("end_date", "start_date")
    offsets = F.when(span_days >= 0, F.sequence(F.lit(0), span_days, F.lit(chunk_days)))
    start = F.date_add("start_date", F.col("offset"))
    return ranges.select("*", F.posexplode(offsets).alias("position", "offset")).select(
        *ranges.columns,
        (F.col("position") + 1).alias("chunk_no"),
        start.alias("chunk_start"),
        F.least(F.date_add(start, chunk_days - 1), "end_date").alias("chunk_end"),
    )


def whole_years(
    year: int | None = None, start: date | None = None, end: date | None = None
) -> range | None:
    """Return the years spanned by ``year`` or a date range. With no arguments, return None, meaning all years."""
    if year is not None and (start or end):
        raise ValueError("Give either a year or a date range")
    if year is not None:
        return range(year, year + 1)
    if start is None and end is None:
        return None
    if start is None or end is None or start > end:
        raise ValueError("A date range needs a start and an end, in that order")
    return range(start.year, end.year + 1)


def within_years(
    rows: DataFrame, years: range | None, date_col: str = "c_date"
) -> DataFrame:
    """Filter rows to the given years, using a date range to allow Parquet predicate pushdown."""
    if years is None:
        return rows
    return rows.where(
        F.col(date_col).between(date(years[0], 1, 1), date(years[-1], 12, 31))
    )
