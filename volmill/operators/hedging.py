"""Session-to-session option P&L for backtesting volatility signals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volmill.functions.black_scholes import VOL_RANGE
from volmill.operators.pairs import first_legs
from volmill.schemas import DATE, LEG_KEY, columns
from volmill.sources.tables import distinct_days
from volmill.sources.values import create_local_dataframe

OPTION_KEY = ("stocks_id", "expiration_date", "k", "side")


def delta_hedged_pnl(quotes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the delta-hedged P&L of holding one unit of each validly quoted option until the next session.

    ``vega_pnl`` is the P&L attributed to the change in implied volatility. Options are keyed by underlying, expiry,
    strike and side, so a series survives a ticker change but breaks on a session without a valid quote. Interest and
    costs are excluded. Quotes are deduplicated first, so the window sees at most one row per option and day.
    """
    trade_dates = sorted(distinct_days(sessions, "trade_date"))
    calendar = create_local_dataframe(
        quotes.sparkSession,
        zip(trade_dates, [*trade_dates[1:], None]),
        columns(c_date=DATE, next_date=DATE),
    )
    legs = (
        first_legs(quotes)
        .where(
            "bid > 0 AND bid <= ask AND k > 0 AND s > 0 AND IF(side = 'c', delta, -delta) BETWEEN 0 AND 1"
        )
        .where(F.col("iv").between(*VOL_RANGE))
        .withColumn("mid", F.expr("(bid + ask) / 2"))
        .join(F.broadcast(calendar), "c_date")
    )
    next_quote = F.lead(F.struct("c_date", "mid", "s", "iv")).over(
        Window.partitionBy(*OPTION_KEY).orderBy("c_date")
    )
    positions = legs.withColumn("later", next_quote).where("later.c_date = next_date")
    return positions.selectExpr(
        *LEG_KEY,
        "next_date",
        "mid",
        "later.mid AS next_mid",
        "later.mid - mid - delta * (later.s - s) AS pnl",
        "100 * vega * (later.iv - iv) AS vega_pnl",
    ).withColumn("other_pnl", F.expr("pnl - vega_pnl"))
