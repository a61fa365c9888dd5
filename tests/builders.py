"""Builders for small input tables. All tickers, prices and files in these tests are synthetic."""

import gzip
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from volmill import schemas
from volmill.sources.bar_folder import object_key

DEFAULT_QUOTE = {
    "symbol": "AAA",
    "stocks_id": 1,
    "c_date": date(2024, 1, 2),
    "expiration_date": date(2024, 3, 15),
    "price_strike": 100.0,
    "call_put": "C",
    "iv": 0.25,
    "delta": 0.5,
    "vega": 0.25,
    "bid": 5.0,
    "ask": 5.0625,
    "underlying_price": 102.0,
    "dte": 73,
    "received_at": datetime(2024, 1, 3, tzinfo=UTC),
}


def make_quote(**values) -> dict:
    """Build a valid call quote with optional field overrides."""
    return DEFAULT_QUOTE | values


def make_call_put_pair(
    call: Mapping | None = None, put: Mapping | None = None, **shared
) -> list[dict]:
    """Build a matching pair of call and put quotes."""
    return [
        make_quote(**shared | dict(call or {})),
        make_quote(**{"call_put": "P", "delta": -0.5} | shared | dict(put or {})),
    ]


def with_ingest_seq(quotes: Iterable[dict]) -> list[dict]:
    """Return the quotes with any missing ``ingest_seq`` set to the 1-based input position."""
    return [{"ingest_seq": seq} | row for seq, row in enumerate(quotes, 1)]


def epoch_seconds(local_time: str) -> int:
    """Convert an ISO timestamp in New York local time to epoch seconds."""
    return int(
        datetime.fromisoformat(local_time)
        .replace(tzinfo=ZoneInfo("America/New_York"))
        .timestamp()
    )


def bar(
    local_time: str, close: float | None, ticker: str | None = "AAA", **values
) -> dict:
    """Build a bar with equal OHLC prices, a nanosecond timestamp and a source file named after its date."""
    return {
        "ticker": ticker,
        "window_start": epoch_seconds(local_time) * 10**9,
        **dict.fromkeys(("open", "high", "low", "close"), close),
        "volume": 100,
        "transactions": 1,
        "source_file": f"{local_time[:10]}_bars_1m.parquet",
    } | values


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Create an Arrow table with the given schema, filling missing values with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame with the given rows and schema."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_quotes_df(spark: SparkSession, quotes: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of raw quotes, with ``ingest_seq`` defaulting to input order."""
    return table(spark, with_ingest_seq(quotes), schemas.DELIVERED_QUOTES)


def make_bars_df(spark: SparkSession, bars: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of raw bars."""
    return table(spark, bars, schemas.DELIVERED_BARS)


def make_tickers_df(spark: SparkSession, *symbols: str | None) -> DataFrame:
    """Create a watchlist DataFrame from ticker symbols."""
    return table(spark, [{"symbol": symbol} for symbol in symbols], schemas.WATCHLIST)


def make_holidays_df(spark: SparkSession, *days: date) -> DataFrame:
    """Create a DataFrame of holiday dates."""
    return table(spark, [{"holiday_date": day} for day in days], schemas.HOLIDAYS)


def write_parquet(path: Path, rows: Iterable[Mapping], schema: StructType) -> str:
    """Write the rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def _overwrite_preserving_mtime(path: Path, content: bytes) -> None:
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def corrupt_file(path: Path) -> None:
    """Corrupt a file while preserving its size and mtime, so the change is only detectable by reading it."""
    _overwrite_preserving_mtime(path, b"\xff" * path.stat().st_size)


def corrupt_data_pages(path: Path) -> None:
    """Corrupt a Parquet file's data pages while preserving its size and mtime and keeping the footer readable."""
    content = path.read_bytes()
    footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
    _overwrite_preserving_mtime(path, footer.rjust(len(content), b"\xff"))


def write_bar_file(root_dir: Path, day: date, *lines: str) -> Path:
    """Write one day's gzipped bar file using the vendor's directory layout."""
    path = root_dir / object_key(day)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return path
