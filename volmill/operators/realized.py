"""Daily realized volatility under four definitions, and rolling volatility per symbol."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volmill.functions.numeric import log_return, square
from volmill.functions.time import (
    ANCHORED_SESSION,
    CLOCK_SESSION,
    CLOCK_SESSION_WITH_CLOSE,
    Session,
    int_div,
)
from volmill.operators.bars import (
    SAMPLING_INTERVALS,
    bucket_returns,
    closing_bars,
    repartition_session_closes,
    log_returns,
)
from volmill.operators.dedup import union_by_name
from volmill.schemas import REALIZED_VOL, SYMBOL_DAY
from volmill.sources.scratch import materialize

TRADING_DAYS = 252
# Minimum number of returns per day for each sampling interval: about 85% of a full session.
MIN_RETURNS = {1: 330, 5: 66, 15: 22, 30: 11}
ROLLING_DAYS = (1, 5, 21)
EWMA_DECAY = 0.94
EWMA_BLOCK_DAYS = 4096


@dataclass(frozen=True)
class VarianceProfile:
    """Configuration of a realized variance estimator.

    If ``summed`` is set, a day's squared returns are summed. Otherwise they are averaged, so ``rv`` and
    ``sigma_daily`` are per-bucket values, annualized using ``minutes_per_day``. With the default 24-hour day,
    annualized volatility is about 1.92 times the summed estimate; 390 minutes makes the two agree.
    """

    name: str
    session: Session
    summed: bool = False
    overnight: bool = False
    min_returns: Mapping[int, int] | None = None
    minutes_per_day: int = 1440


ANCHORED_MEAN = VarianceProfile("anchored_mean", ANCHORED_SESSION)
CLOCK_MEAN = VarianceProfile("clock_mean", CLOCK_SESSION)
CLOCK_SUM_GATED = VarianceProfile(
    "clock_sum_gated", CLOCK_SESSION_WITH_CLOSE, summed=True, min_returns=MIN_RETURNS
)
OVERNIGHT_SUM = VarianceProfile(
    "overnight_sum", CLOCK_SESSION_WITH_CLOSE, summed=True, overnight=True
)
PROFILES = {
    profile.name: profile
    for profile in (ANCHORED_MEAN, CLOCK_MEAN, CLOCK_SUM_GATED, OVERNIGHT_SUM)
}
SESSIONS = tuple(dict.fromkeys(profile.session for profile in PROFILES.values()))


def daily_sums(returns: DataFrame) -> DataFrame:
    """Aggregate counts, the sum of squared returns, and the first and last close per symbol, day, session and interval."""
    return returns.groupBy(*SYMBOL_DAY, "session_no", "k").agg(
        F.count("*").alias("n_buckets"),
        F.count("r").alias("n_ret"),
        F.coalesce(F.sum(square("r")), F.lit(0.0)).alias("sum_squares"),
        F.min_by("close_k", "bucket_ms").alias("first_close"),
        F.max_by("close_k", "bucket_ms").alias("last_close"),
    )


def with_overnight_return(sums: DataFrame) -> DataFrame:
    """Add ``overnight_r`` to daily sums: the log return since the symbol's last close on ``previous_date``.

    The window sees only one row per day and interval, so a symbol's bars are never shuffled into a single task. All
    intervals share the same final close, so a prior day needs only one row with its ``last_close``.
    """
    symbol_window = Window.partitionBy("symbol", "session_no").orderBy(
        F.unix_date("trade_date")
    )
    previous_day = F.last(F.struct("trade_date", "last_close")).over(
        symbol_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    overnight_cols = {
        "previous_date": F.col("eve.trade_date"),
        "overnight_r": log_return("first_close", "eve.last_close"),
    }
    return sums.withColumn("eve", previous_day).withColumns(overnight_cols).drop("eve")


def filter_min_returns(sums: DataFrame, thresholds: Mapping[int, int]) -> DataFrame:
    """Keep rows that meet the minimum return count for their interval. The minimum defaults to one."""
    min_returns = F.coalesce(
        *(F.when(F.col("k") == k, n) for k, n in thresholds.items()), F.lit(1)
    )
    return sums.where(F.col("n_ret") >= min_returns)


def daily_statistics(
    sums: DataFrame, profile: VarianceProfile, *passthrough_cols: str
) -> DataFrame:
    """Compute the profile's variance and daily and annualized volatility from daily sums, keeping ``passthrough_cols``."""
    if profile.overnight:
        sums = with_overnight_return(sums).withColumns(
            {
                "n_ret": F.expr("n_ret + IF(overnight_r IS NULL, 0, 1)"),
                "sum_squares": F.expr(
                    "sum_squares + coalesce(overnight_r * overnight_r, 0)"
                ),
            }
        )
    if profile.min_returns is not None:
        sums = filter_min_returns(sums, profile.min_returns)
    if profile.summed:
        rv = F.when(F.col("n_ret") > 0, F.col("sum_squares"))
        periods_per_year = F.lit(TRADING_DAYS)
    else:
        rv = F.try_divide("sum_squares", "n_ret")
        periods_per_year = TRADING_DAYS * profile.minutes_per_day / F.col("k")
    statistics = {
        "rv": rv,
        "sigma_daily": F.sqrt(rv),
        "sigma_annualized": F.sqrt(rv * periods_per_year),
    }
    return sums.withColumns(statistics).select(*REALIZED_VOL.names, *passthrough_cols)


def session_sums(
    closes: DataFrame,
    profile: VarianceProfile,
    intervals: Sequence[int] = SAMPLING_INTERVALS,
) -> DataFrame:
    """Compute ``daily_sums`` from closes that are already repartitioned, bucketed or downsampled to minutes."""
    return daily_sums(log_returns(closing_bars(closes, [profile.session], intervals)))


def realized_vol_from_closes(
    closes: DataFrame,
    profile: VarianceProfile = ANCHORED_MEAN,
    intervals: Sequence[int] = SAMPLING_INTERVALS,
) -> DataFrame:
    """Compute realized volatility per symbol, day and sampling interval from closes prepared as for ``session_sums``."""
    return daily_statistics(session_sums(closes, profile, intervals), profile)


def realized_vol(
    bars: DataFrame,
    profile: VarianceProfile = ANCHORED_MEAN,
    intervals: Sequence[int] = SAMPLING_INTERVALS,
) -> DataFrame:
    """Compute realized volatility from normalized bars, regardless of their partitioning or row count."""
    return realized_vol_from_closes(
        repartition_session_closes(bars, [profile.session]), profile, intervals
    )


def realized_vol_by_profile(
    closes: DataFrame, intervals: Sequence[int] = SAMPLING_INTERVALS
) -> DataFrame:
    """Compute realized volatility for every profile, labelled by ``profile``, in one pass over all sessions' closes."""
    sums = materialize(
        daily_sums(log_returns(closing_bars(closes, SESSIONS, intervals)))
    )

    def compute_profile_stats(profile: VarianceProfile) -> DataFrame:
        profile_sums = sums.where(
            F.col("session_no") == SESSIONS.index(profile.session)
        )
        return daily_statistics(profile_sums, profile).select(
            F.lit(profile.name).alias("profile"), "*"
        )

    return union_by_name(
        [compute_profile_stats(profile) for profile in PROFILES.values()]
    )


def overnight_returns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's overnight return from one-minute closes, and its share of that day's variance."""
    sums = with_overnight_return(
        daily_sums(bucket_returns(bars, [1], OVERNIGHT_SUM.session))
    )
    variance_share = F.try_divide(
        square("overnight_r"), square("overnight_r") + F.col("sum_squares")
    )
    returns = sums.where("overnight_r IS NOT NULL")
    return returns.select(
        *SYMBOL_DAY,
        "previous_date",
        "overnight_r",
        variance_share.alias("variance_share"),
    )


def volatility_signature(bars: DataFrame) -> DataFrame:
    """Compute each symbol's mean annualized volatility by profile and interval in one pass over the bars."""
    means = (
        realized_vol_by_profile(repartition_session_closes(bars, SESSIONS))
        .where("sigma_annualized IS NOT NULL")
        .groupBy("symbol", "profile", "k")
        .agg(
            F.count("*").alias("n_days"), F.avg("sigma_annualized").alias("mean_sigma")
        )
    )
    sigma_k30 = F.max(F.expr("IF(k = 30, mean_sigma, NULL)")).over(
        Window.partitionBy("symbol", "profile")
    )
    return means.withColumn("ratio_to_k30", F.try_divide("mean_sigma", sigma_k30))


def daily_variance(bars: DataFrame, minutes: int = 5) -> DataFrame:
    """Sum squared returns per symbol and day as ``variance``. Days without a return are omitted."""
    returns = bucket_returns(bars, [minutes]).where("r IS NOT NULL")
    return returns.groupBy(*SYMBOL_DAY).agg(F.sum(square("r")).alias("variance"))


def _with_ewma(variances: DataFrame) -> DataFrame:
    """Add ``ewma``, the exponentially weighted variance, as a running sum of rescaled terms.

    The scale factor resets in each block of days to avoid overflow, and the previous block's total is carried forward.
    Older blocks are ignored because their weight has decayed below 1e-110.
    """
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    block_window = Window.partitionBy(
        "symbol", int_div("day_no", EWMA_BLOCK_DAYS)
    ).orderBy("trade_date")
    day_in_block = F.col("day_no") % EWMA_BLOCK_DAYS
    decay = F.pow(F.lit(EWMA_DECAY), day_in_block)
    term = F.col("variance") * F.when(F.col("day_no") == 0, 1.0).otherwise(
        1 - EWMA_DECAY
    )
    block_total = F.when(day_in_block == EWMA_BLOCK_DAYS - 1, F.col("own_block"))
    previous_total = F.last(block_total, ignorenulls=True).over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        variances.withColumn("day_no", F.row_number().over(symbol_window) - 1)
        .withColumn(
            "own_block",
            decay
            * F.sum(term / decay).over(block_window.rowsBetween(*cumulative_frame)),
        )
        .withColumn(
            "ewma",
            F.col("own_block")
            + EWMA_DECAY * decay * F.coalesce(previous_total, F.lit(0.0)),
        )
    )


def rolling_realized_vol(variances: DataFrame) -> DataFrame:
    """Compute each symbol's annualized volatility over the trailing day, week and month, plus an EWMA estimate."""
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    rolling_vols = []
    for days in ROLLING_DAYS:
        mean_variance = F.avg("variance").over(
            symbol_window.rowsBetween(1 - days, Window.currentRow)
        )
        rolling_vols.append(
            F.when(
                F.col("day_no") >= days - 1, F.sqrt(TRADING_DAYS * mean_variance)
            ).alias(f"vol_{days}")
        )
    ewma_vol = F.sqrt(TRADING_DAYS * F.col("ewma")).alias("vol_ewma")
    return _with_ewma(variances).select(*SYMBOL_DAY, *rolling_vols, ewma_vol)
