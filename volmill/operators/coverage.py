"""Profile the quote table: row counts, date coverage, gaps, revisions and approximate statistics."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from volmill.operators.calendar import on_trading_days
from volmill.schemas import CURVE_KEY, DAY_KEY
from volmill.sources.scratch import materialize

COVERAGE_SINCE = date(2007, 1, 1)
VERSION_COLUMNS = ("iv", "delta", "vega", "bid", "ask", "underlying_price", "dte")
SPREAD_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# 2**14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14


def load_coverage(
    quotes: DataFrame, since: date = COVERAGE_SINCE, **extra: Column
) -> DataFrame:
    """Compute the first date, last date, raw quote count and any ``extra`` aggregates per underlying.

    ``quotes`` may be a streaming DataFrame.
    """
    recent_quotes = quotes.where(F.col("c_date") >= since)
    return recent_quotes.groupBy("stocks_id").agg(
        F.min("c_date").alias("min_d"),
        F.max("c_date").alias("max_d"),
        F.count("*").alias("n"),
        *(expr.alias(name) for name, expr in extra.items()),
    )


def quote_row_counts(quotes: DataFrame) -> DataFrame:
    """Count quotes per symbol and in total. The total row is present even for an empty table."""
    per_symbol = quotes.groupBy("symbol").agg(F.count("*").alias("n"))
    total = per_symbol.selectExpr(
        "'total' AS scope", "string(NULL) AS symbol", "coalesce(sum(n), 0) AS n"
    )
    return per_symbol.selectExpr("'symbol' AS scope", "symbol", "n").unionByName(total)


def quote_revisions(quotes: DataFrame) -> DataFrame:
    """Find quotes redelivered with different values, which keep-first deduplication would hide."""
    keys = (*CURVE_KEY, "option_symbol", "price_strike", "call_put")
    versions = quotes.groupBy(*keys, *VERSION_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("ingest_seq").alias("first"),
        F.max("ingest_seq").alias("last"),
    )
    histories = versions.groupBy(*keys).agg(
        F.sum("copies").alias("n_copies"),
        F.count("*").alias("n_versions"),
        F.min("first").alias("first_seq"),
        F.max("last").alias("last_seq"),
        F.min_by("iv", "first").alias("first_iv"),
        F.max_by("iv", "last").alias("last_iv"),
    )
    return histories.where("n_versions > 1")


def quote_calendar_gaps(quotes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find runs of missing trading days between consecutive quote dates of each underlying.

    Most candidate gaps, such as weekends, are shared by many underlyings, so each distinct date range is checked
    against the trading calendar only once.
    """
    quoted_days = on_trading_days(
        quotes.select(*DAY_KEY).dropna(), "c_date", holidays
    ).distinct()
    previous_date = F.lag("c_date").over(
        Window.partitionBy("stocks_id").orderBy("c_date")
    )
    candidate_gaps = materialize(
        quoted_days.select(
            "stocks_id",
            F.date_add(previous_date, 1).alias("first_day"),
            F.date_sub("c_date", 1).alias("last_day"),
        ).where("first_day <= last_day")
    )
    range_cols = ["first_day", "last_day"]
    days = (
        candidate_gaps.select(range_cols)
        .distinct()
        .withColumn("day", F.explode(F.sequence(*range_cols)))
    )
    gaps = (
        on_trading_days(days, "day", holidays)
        .groupBy(range_cols)
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").alias("n_days"),
        )
    )
    return candidate_gaps.join(gaps, range_cols).drop(*range_cols)


def _approx_quantiles(
    grouped: GroupedData, value_col: str, quantiles: Mapping[str, float], accuracy: int
) -> DataFrame:
    estimates = F.percentile_approx(value_col, list(quantiles.values()), accuracy)
    return grouped.agg(
        F.count("*").alias("n"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def approx_spread_quantiles(pairs: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate normalized half-spread quantiles per underlying and overall (null ``stocks_id``).

    The relative rank error is at most ``1 / accuracy``.
    """
    grouped = pairs.where("half_spread_norm IS NOT NULL").rollup("stocks_id")
    return _approx_quantiles(grouped, "half_spread_norm", SPREAD_QUANTILES, accuracy)


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate return quantiles across symbols per day and interval, with rank error at most ``1 / accuracy``."""
    grouped = returns.where("r IS NOT NULL").groupBy("trade_date", "k")
    return _approx_quantiles(grouped, "r", RETURN_QUANTILES, accuracy)


def approx_contract_counts(quotes: DataFrame) -> DataFrame:
    """Estimate distinct option contract counts by underlying and month, with totals under null keys.

    One HyperLogLog sketch is built per underlying and month. The totals merge those sketches.
    """
    sketches = (
        quotes.where(
            "stocks_id IS NOT NULL AND c_date IS NOT NULL AND option_symbol IS NOT NULL"
        )
        .select(
            "stocks_id",
            F.trunc("c_date", "month").alias("month_start"),
            F.xxhash64("option_symbol").alias("id"),
        )
        .groupBy("stocks_id", "month_start")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("id", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    return sketches.cube("stocks_id", "month_start").agg(
        F.sum("n").alias("n_quotes"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_contracts"),
    )
