"""Compare option data with bars. Both feeds are aggregated by day, then joined on each underlying's daily ticker."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volmill.functions.numeric import square
from volmill.operators.realized import TRADING_DAYS
from volmill.operators.screens import MAX_STALE_DAYS
from volmill.schemas import CURVE_KEY, DAY_KEY
from volmill.sources.scratch import materialize


def _with_ticker_facts(
    days: DataFrame, daily_tickers: DataFrame, facts: DataFrame
) -> DataFrame:
    """Left-join each underlying-day to its ticker and to the ``facts`` for that ``ticker`` and ``c_date``."""
    return days.join(
        daily_tickers.join(facts, ["ticker", "c_date"], "left"), list(DAY_KEY), "left"
    )


def spot_close_reconciliation(
    atm: DataFrame, daily_tickers: DataFrame, closes: DataFrame
) -> DataFrame:
    """Compare each day's median spot across expiries with the session's last close in the bar feed."""
    spots = atm.groupBy(*DAY_KEY).agg(F.median("s").alias("spot"))
    bar_closes = closes.selectExpr(
        "symbol AS ticker", "trade_date AS c_date", "close AS bar_close"
    )
    return _with_ticker_facts(spots, daily_tickers, bar_closes).selectExpr(
        *DAY_KEY, "ticker", "spot", "bar_close", "spot / bar_close AS ratio"
    )


def implied_realized_spread(
    iv_series: DataFrame, daily_tickers: DataFrame, rolling_vol: DataFrame
) -> DataFrame:
    """Compute implied volatility minus the latest monthly realized volatility that is at most a week old.

    Each realized value is exploded over the few dates on which it is the latest, which turns the as-of join
    into an equi-join.
    """
    next_date = F.lead("trade_date").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    valid_until = F.least(
        F.date_sub(next_date, 1), F.date_add("trade_date", MAX_STALE_DAYS)
    )
    realized_as_of = (
        rolling_vol.where("vol_21 IS NOT NULL")
        .withColumn("valid_until", valid_until)
        .selectExpr(
            "symbol AS ticker",
            "explode(sequence(trade_date, valid_until)) AS c_date",
            "trade_date AS rv_date",
            "vol_21 AS realized_vol",
        )
    )
    return _with_ticker_facts(iv_series, daily_tickers, realized_as_of).selectExpr(
        *DAY_KEY,
        "ticker",
        "iv",
        "rv_date",
        "realized_vol",
        "iv - realized_vol AS spread"
    )


def variance_risk_premium(
    atm: DataFrame, daily_tickers: DataFrame, variances: DataFrame
) -> DataFrame:
    """Compute each expired curve's implied variance minus the variance realized between its quote date and expiry.

    Daily variances are collected into monthly arrays of at most 31 entries, and a curve joins only the months it spans.
    """
    monthly_variances = materialize(
        variances.groupBy(
            F.col("symbol").alias("ticker"),
            F.trunc("trade_date", "month").alias("month"),
        ).agg(
            F.collect_list(F.struct("trade_date", "variance")).alias("days"),
            F.max("trade_date").alias("last_day"),
        )
    )
    first_month, last_day = monthly_variances.agg(
        F.min("month"), F.max("last_day")
    ).first()
    expiry = F.col("expiration_date")
    curve_months = F.sequence(
        F.greatest(F.trunc("c_date", "month"), F.lit(first_month)),
        F.trunc(expiry, "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    return (
        atm.where(
            (expiry > F.col("c_date"))
            & expiry.between(F.lit(first_month), F.lit(last_day))
        )
        .join(daily_tickers, list(DAY_KEY))
        .select(
            *CURVE_KEY,
            "ticker",
            square("iv_atm").alias("implied_var"),
            F.explode(curve_months).alias("month")
        )
        .join(monthly_variances, ["ticker", "month"])
        .select(*CURVE_KEY, "ticker", "implied_var", F.inline("days"))
        .where("trade_date > c_date AND trade_date <= expiration_date")
        .groupBy(*CURVE_KEY, "ticker")
        .agg(
            F.count("*").alias("n_days"),
            F.max("implied_var").alias("implied_var"),
            (TRADING_DAYS * F.avg("variance")).alias("realized_var"),
        )
        .withColumn("premium", F.expr("implied_var - realized_var"))
    )
