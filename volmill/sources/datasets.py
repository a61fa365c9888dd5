"""Read input tables from a folder where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from volmill import schemas

INPUT_TABLES = {
    "option_quotes": schemas.DELIVERED_QUOTES,
    "quote_responses": schemas.RESPONSES,
    "quote_files": schemas.QUOTE_FILES,
    "quote_file_rows": schemas.QUOTE_FILE_ROWS,
    "ingestions": schemas.LEDGER,
    "minute_bars": schemas.DELIVERED_BARS,
    "bar_files": schemas.BAR_FILES,
    "bar_file_lines": schemas.BAR_FILE_LINES,
    "watchlist": schemas.WATCHLIST,
    "market_holidays": schemas.HOLIDAYS,
    "rv_outputs": schemas.OUTPUT_LISTING,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))
