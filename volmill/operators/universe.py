"""The symbol universe that each feed loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.functions.text import strip_whitespace

FEEDS = ("options", "bars")


def clean_symbols(tickers: DataFrame, feed: str) -> DataFrame:
    """Trim ``symbol`` and drop blanks. Symbols are upper-cased for the bars feed and keep their case for options."""
    if feed not in FEEDS:
        raise ValueError(f"Unknown feed {feed!r}; use one of {', '.join(FEEDS)}")
    symbol = strip_whitespace("symbol")
    return tickers.withColumn(
        "symbol", F.upper(symbol) if feed == "bars" else symbol
    ).where("symbol <> ''")


def find_symbol_column_index(column_names: list[str], feed: str) -> int:
    """Return the index of the ticker list column that holds the feed's symbols."""
    if feed == "options":
        candidates = [name.lower() for name in column_names]
        accepted_names = ("symbol", "ticker")
    else:
        candidates = column_names
        accepted_names = ("Symbol", "symbol", "ticker", "Ticker")
    for name in accepted_names:
        if name in candidates:
            return candidates.index(name)
    raise ValueError(
        f"The ticker list needs a column named {' or '.join(accepted_names)}, but has {column_names}"
    )


def symbol_universe(tickers: DataFrame, feed: str) -> DataFrame:
    """Return the distinct cleaned symbols of a ticker list as a single ``symbol`` column."""
    symbol_index = find_symbol_column_index(tickers.columns, feed)
    column_names = [
        "symbol" if index == symbol_index else f"other_{index}"
        for index in range(len(tickers.columns))
    ]
    return clean_symbols(tickers.toDF(*column_names).select("symbol"), feed).distinct()


def filter_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Upper-case ``ticker`` and keep only the bars whose ticker is in the universe."""
    listed_tickers = universe.select(F.col("symbol").alias("ticker"))
    return (
        bars.withColumn("ticker", F.upper("ticker"))
        .join(listed_tickers, "ticker", "left_semi")
        .select(bars.columns)
    )


def universe_coverage(tickers: DataFrame, feed_rows: DataFrame, feed: str) -> DataFrame:
    """Return every symbol in the universe or in ``feed_rows``, with a ``listed`` flag and its feed row count."""
    counts = (
        feed_rows.where("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(F.count("*").alias("n_rows"))
    )
    listed_symbols = symbol_universe(tickers, feed).withColumn("listed", F.lit(True))
    coverage = listed_symbols.join(counts, "symbol", "full").fillna(
        {"listed": False, "n_rows": 0}
    )
    return coverage.select(F.lit(feed).alias("feed"), "*")
