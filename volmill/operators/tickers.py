"""Point-in-time mapping of underlyings to tickers, used to join option quotes to bars across ticker changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volmill.operators.components import connected_components
from volmill.schemas import DAY_KEY
from volmill.sources.scratch import materialize


def daily_tickers(quotes: DataFrame) -> DataFrame:
    """Return the upper-cased ``ticker`` of the first ingested quote per underlying and day."""
    # Taking the minimum per symbol is a hash aggregate. Aggregating the string column directly would sort all quotes.
    daily_symbols = (
        quotes.where(
            "stocks_id IS NOT NULL AND c_date IS NOT NULL AND symbol IS NOT NULL"
        )
        .groupBy(*DAY_KEY, "symbol")
        .agg(F.min("ingest_seq").alias("ingest_seq"))
    )
    return daily_symbols.groupBy(*DAY_KEY).agg(
        F.upper(F.min_by("symbol", "ingest_seq")).alias("ticker")
    )


def ticker_history(quotes: DataFrame) -> DataFrame:
    """Return one row per run of consecutive quote dates on which an underlying had the same ticker."""
    underlying_window = Window.partitionBy("stocks_id")
    date_window = underlying_window.orderBy("c_date")
    return (
        daily_tickers(quotes)
        .withColumn("renamed", F.col("ticker") != F.lag("ticker").over(date_window))
        .withColumn("stretch", F.count_if("renamed").over(date_window))
        .groupBy("stocks_id", "stretch", "ticker")
        .agg(
            F.min("c_date").alias("first_date"),
            F.max("c_date").alias("last_date"),
            F.count("*").alias("n_days"),
        )
        .withColumn(
            "is_current", F.col("stretch") == F.max("stretch").over(underlying_window)
        )
        .drop("stretch")
    )


def ticker_identity_groups(quotes: DataFrame) -> DataFrame:
    """Group underlyings into connected components by shared ticker, each identified by its smallest ``stocks_id``."""
    underlying_tickers = materialize(
        quotes.where("stocks_id IS NOT NULL AND symbol IS NOT NULL")
        .select("stocks_id", F.upper("symbol").alias("ticker"))
        .distinct()
    )
    # Linking a ticker's underlyings to its owner (the smallest stocks_id) connects them all with one edge each.
    owners = materialize(
        underlying_tickers.groupBy("ticker").agg(F.min("stocks_id").alias("owner"))
    )
    edges = underlying_tickers.join(owners, "ticker")
    components = connected_components(
        edges.selectExpr("stocks_id AS node", "owner AS root")
    )
    members = materialize(
        edges.groupBy("stocks_id")
        .agg(F.count_if(F.expr("owner = stocks_id")).alias("n_owned"))
        .join(components.withColumnRenamed("node", "stocks_id"), "stocks_id", "left")
        .select(
            "stocks_id", F.coalesce("root", "stocks_id").alias("group_id"), "n_owned"
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("n_underlyings"), F.sum("n_owned").alias("n_tickers")
    )
    members_with_sizes = members.join(materialize(group_sizes), "group_id")
    return members_with_sizes.select(
        "stocks_id", "group_id", "n_underlyings", "n_tickers"
    )
