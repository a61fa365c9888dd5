"""Intraday return analytics: jumps, bad prints, time-of-day seasonality and beta to an index.

Every function takes normalized bars.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volmill.functions.numeric import square
from volmill.functions.time import MINUTE_MS, int_div
from volmill.operators.bars import bucket_returns
from volmill.schemas import SYMBOL_DAY
from volmill.sources.scratch import materialize

SPIKE_THRESHOLD = 0.03
# Matches the output ordering of ``bucket_returns``, so windows that use it avoid an extra sort.
SAMPLED_DAY_KEY = (*SYMBOL_DAY, "session_no", "k")


def bar_price_spikes(bars: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Find one-minute closes that spike and immediately revert, with their share of the day's variance."""
    bucket_window = Window.partitionBy(*SAMPLED_DAY_KEY).orderBy("bucket_ms")
    full_day_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    variance_share = (square("r") + square("next_r")) / F.col("variance")
    return (
        bucket_returns(bars, [1])
        .withColumns(
            {
                "next_r": F.lead("r").over(bucket_window),
                "variance": F.sum(square("r")).over(full_day_window),
            }
        )
        .where(
            F.expr("r * next_r < 0")
            & (F.least(F.abs("r"), F.abs("next_r")) > threshold)
        )
        .select(
            *SYMBOL_DAY,
            "t_bucket",
            "close_k",
            "r",
            "next_r",
            variance_share.alias("variance_share")
        )
    )


def jump_variation(bars: DataFrame, minutes: int = 5) -> DataFrame:
    """Compute daily realized variance, up and down semivariances, and the jump share implied by bipower variation."""
    previous_return = F.lag("r").over(
        Window.partitionBy(*SAMPLED_DAY_KEY).orderBy("bucket_ms")
    )
    return (
        bucket_returns(bars, [minutes])
        .where("r IS NOT NULL")
        .withColumn("previous_r", previous_return)
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.count("*").alias("n_ret"),
            F.sum(square("r")).alias("rv"),
            F.expr("sum(IF(r > 0, r * r, 0)) AS rv_up"),
            F.expr("sum(IF(r < 0, r * r, 0)) AS rv_down"),
            (math.pi / 2 * F.sum(F.abs("r") * F.abs("previous_r"))).alias("bipower"),
        )
        .where("n_ret >= 2")
        .withColumn("jump_share", F.expr("try_divide(greatest(rv - bipower, 0), rv)"))
    )


def _gapless_returns(bars: DataFrame, minutes: int) -> DataFrame:
    return bucket_returns(bars, [minutes]).where("adjacent AND r IS NOT NULL")


def intraday_vol_profile(bars: DataFrame, minutes: int = 5) -> DataFrame:
    """Compute the distribution of each symbol's variance by local time of day."""
    bucket_means = (
        _gapless_returns(bars, minutes)
        .groupBy("symbol", int_div("bucket_ms", MINUTE_MS).alias("minute"))
        .agg(F.count("*").alias("n_ret"), F.avg(square("r")).alias("mean_sq_return"))
    )
    total_variance = F.sum("mean_sq_return").over(Window.partitionBy("symbol"))
    return bucket_means.select(
        "symbol",
        F.format_string("%02d:%02d", int_div("minute", 60), F.col("minute") % 60).alias(
            "bucket_time"
        ),
        "n_ret",
        "mean_sq_return",
        F.try_divide("mean_sq_return", total_variance).alias("variance_share"),
    )


def realized_beta(bars: DataFrame, index_symbol: str, minutes: int = 5) -> DataFrame:
    """Compute each symbol's monthly beta and correlation against ``index_symbol`` from time-aligned returns."""
    is_index = F.col("symbol") == index_symbol.upper()
    index_returns = materialize(
        _gapless_returns(bars.where(is_index), minutes).selectExpr("t_bucket", "r AS m")
    )
    return (
        _gapless_returns(bars.where(~is_index), minutes)
        .join(index_returns, "t_bucket")
        .groupBy("symbol", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_obs"),
            F.expr("try_divide(sum(r * m), sum(m * m)) AS beta"),
            F.expr(
                "try_divide(sum(r * m), sqrt(sum(r * r) * sum(m * m))) AS correlation"
            ),
        )
    )
