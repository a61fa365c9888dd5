"""Screens over a daily implied-volatility series with columns ``stocks_id``, ``c_date`` and ``iv``.

The series has one row per underlying and day regardless of quote volume, so per-underlying windows stay small.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volmill.operators.order_statistics import exact_summary
from volmill.operators.universe import clean_symbols
from volmill.schemas import DAY_KEY
from volmill.sources.scratch import materialize

IV_TOLERANCE = 1e-9
# Maximum gap, in calendar days, for two observations to count as consecutive.
MAX_STALE_DAYS = 7


def underlying_date_window() -> WindowSpec:
    """Return a window partitioned by underlying and ordered by date."""
    return Window.partitionBy("stocks_id").orderBy("c_date")


def implied_vol_rank(iv_series: DataFrame, lookback: int = 252) -> DataFrame:
    """Compute IV rank and percentile over each underlying's last ``lookback`` rows, including the current one."""
    iv, history = F.col("iv"), F.col("history")
    iv_range = F.array_max(history) - F.array_min(history)
    n_lower = F.size(F.filter(history, lambda past_iv: iv - past_iv > IV_TOLERANCE))
    trailing_window = underlying_date_window().rowsBetween(
        1 - lookback, Window.currentRow
    )
    return iv_series.withColumn(
        "history", F.collect_list(iv).over(trailing_window)
    ).select(
        *DAY_KEY,
        iv,
        F.size(history).alias("n_obs"),
        F.when(iv_range > IV_TOLERANCE, (iv - F.array_min(history)) / iv_range).alias(
            "iv_rank"
        ),
        (n_lower / F.size(history)).alias("iv_percentile"),
    )


def top_vol_movers(iv_series: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's largest absolute IV changes. Spark applies the limit per task before shuffling by day."""
    iv_changes = (
        iv_series.withColumns(
            {
                "prev_iv": F.lag("iv").over(underlying_date_window()),
                "prev_date": F.lag("c_date").over(underlying_date_window()),
            }
        )
        .where(F.datediff("c_date", "prev_date") <= MAX_STALE_DAYS)
        .withColumn("iv_change", F.expr("iv - prev_iv"))
    )
    rank_window = Window.partitionBy("c_date").orderBy(
        F.round(F.abs("iv_change"), 9).desc(), "stocks_id"
    )
    return (
        iv_changes.withColumn("mover_rank", F.row_number().over(rank_window))
        .where(F.col("mover_rank") <= top_n)
        .select("c_date", "mover_rank", "stocks_id", "iv", "prev_iv", "iv_change")
    )


def sector_vol_summary(
    iv_series: DataFrame, daily_tickers: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Compute the daily mean and exact median IV per watchlist sector and across all underlyings."""
    listed_tickers = clean_symbols(watchlist, "bars").withColumnRenamed(
        "symbol", "ticker"
    )
    sectors = materialize(
        listed_tickers.groupBy("ticker").agg(F.min("sector").alias("sector"))
    )
    iv_by_scope = (
        iv_series.join(daily_tickers.join(sectors, "ticker"), list(DAY_KEY), "left")
        .withColumn("scope", F.explode(F.lit(["sector", "all"])))
        .withColumn("sector", F.when(F.col("scope") == "sector", F.col("sector")))
    )
    return exact_summary(
        iv_by_scope, ["c_date", "scope", "sector"], "iv"
    ).withColumnsRenamed(
        {"n": "n_underlyings", "mean": "mean_iv", "median": "median_iv"}
    )
