"""Recompute implied volatility from quoted prices to audit the vendor's values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volmill.functions.black_scholes import RISK_FREE_RATE, implied_vol
from volmill.functions.numeric import finite_or_null, is_positive
from volmill.operators.pairs import DAYS_PER_YEAR


def live_options(quotes: DataFrame) -> DataFrame:
    """Filter to calls and puts with at least one day to expiry and a finite, positive strike and spot.

    Adds the mid price as ``mid``, which is null unless bid and ask are finite, positive and not crossed.
    """
    is_live_option = F.col("call_put").isin("C", "c", "P", "p") & (F.col("dte") >= 1)
    has_valid_prices = (
        is_positive("bid") & is_positive("ask") & (F.col("bid") <= F.col("ask"))
    )
    options = quotes.where(
        is_live_option & is_positive("price_strike") & is_positive("underlying_price")
    )
    return options.withColumn(
        "mid", F.when(has_valid_prices, F.expr("(bid + ask) / 2"))
    )


def mid_price_vol(rate: float = RISK_FREE_RATE) -> Column:
    """Return the Black-Scholes volatility implied by a live option's mid price."""
    years_to_expiry = F.col("dte") / DAYS_PER_YEAR
    is_call = F.col("call_put").isin("C", "c")
    return implied_vol(
        "mid", "underlying_price", "price_strike", years_to_expiry, is_call, rate
    )


def solve_implied_vol(quotes: DataFrame, rate: float = RISK_FREE_RATE) -> DataFrame:
    """Return each priced option's vendor and recomputed volatility. ``solved_iv`` is null if there is no solution."""
    priced = live_options(quotes).where("mid IS NOT NULL")
    return priced.select(
        "ingest_seq",
        "mid",
        finite_or_null("iv").alias("vendor_iv"),
        mid_price_vol(rate).alias("solved_iv"),
    )
