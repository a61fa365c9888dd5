"""Metrics across the strikes of a curve. All use deduplicated quotes, keeping the first row per strike and side.

Metrics that need ordered strikes use a range-partitioned sort, so no curve has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volmill.functions.black_scholes import RISK_FREE_RATE, VOL_RANGE
from volmill.functions.numeric import square
from volmill.operators.curves import atm_vol, header_iv, smile_points
from volmill.operators.order_statistics import with_neighbours, with_rank
from volmill.operators.pairs import (
    DAYS_PER_YEAR,
    first_legs,
    option_pairs,
    pair_legs,
    usable_quotes,
)
from volmill.schemas import CURVE_KEY, LEG_KEY
from volmill.sources.scratch import materialize

MIN_DISCOUNT = 1e-6
PRICE_TOLERANCE = 1e-6
BOTH_LEGS_PRICED = "bid_c > 0 AND bid_c <= ask_c AND bid_p > 0 AND bid_p <= ask_p"


def rank_strikes(quotes: DataFrame) -> DataFrame:
    """Rank each curve's pairs by distance from spot, separately for strikes below and above it."""
    pair_cols = [*CURVE_KEY, "k", "s", "ivol_mid"]
    # A strike equal to spot is ranked on both sides.
    sides = F.expr(
        "explode(array_compact(array(IF(k <= s, -1, NULL), IF(k >= s, 1, NULL)))) AS side"
    )
    pairs_by_side = option_pairs(quotes).select(
        *pair_cols, F.expr("abs(k - s) AS distance"), sides
    )
    ranked = with_rank(
        pairs_by_side, [*CURVE_KEY, "side"], "distance", F.expr("side * k")
    )
    return ranked.groupBy(pair_cols).agg(
        F.expr("max(IF(side < 0, rank, NULL)) AS rn_below"),
        F.expr("max(IF(side > 0, rank, NULL)) AS rn_above"),
    )


def smile_fit_errors(pairs: DataFrame, headers: DataFrame) -> DataFrame:
    """Summarize the residuals between observed near-the-money IVs and the fitted IVs from each curve header."""
    observed = smile_points(pairs).select(*CURVE_KEY, "k", "ivol_mid")
    return (
        observed.join(headers.where("slope IS NOT NULL"), list(CURVE_KEY))
        .withColumn("error", F.col("ivol_mid") - header_iv(F.expr("ln(k / s)")))
        .groupBy(*CURVE_KEY)
        .agg(
            F.count("*").alias("n_points"),
            F.avg("error").alias("mean_error"),
            F.sqrt(F.avg(square("error"))).alias("rmse"),
            F.max(F.abs("error")).alias("max_abs_error"),
        )
    )


def parity_implied_forward(quotes: DataFrame) -> DataFrame:
    """Fit each curve's discount factor and forward from put-call parity: ``call - put = discount * (forward - k)``."""
    points = (
        pair_legs(usable_quotes(quotes))
        .where(BOTH_LEGS_PRICED)
        .withColumn(
            "call_less_put", F.expr("(bid_c + ask_c) / 2 - (bid_p + ask_p) / 2")
        )
    )
    regressions = points.groupBy(*CURVE_KEY).agg(
        F.count("*").alias("n_points"),
        (-F.regr_slope("call_less_put", "k")).alias("discount"),
        F.regr_intercept("call_less_put", "k").alias("intercept"),
    )
    forward = F.when(
        F.col("discount") > MIN_DISCOUNT, F.col("intercept") / F.col("discount")
    )
    return regressions.where("n_points >= 2").select(
        *CURVE_KEY, "n_points", "discount", forward.alias("forward")
    )


def strike_arbitrage_checks(
    quotes: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Find legs whose bid exceeds the cost of covering them with adjacent strikes.

    A 'vertical' is covered by the next strike deeper in the money, a 'butterfly' by a weighted mix of both neighbours.
    """
    priced_legs = (
        first_legs(quotes)
        .where("bid >= 0 AND bid <= ask AND ask > 0")
        .select(*LEG_KEY, "bid", "ask")
    )
    legs_with_neighbours = with_neighbours(
        priced_legs, [*CURVE_KEY, "side"], ["k", "ask"]
    )
    excesses = legs_with_neighbours.selectExpr(
        *LEG_KEY,
        "bid - IF(side = 'c', lower.ask, higher.ask) AS vertical",
        "bid - (lower.ask + (higher.ask - lower.ask) * (k - lower.k) / (higher.k - lower.k)) AS butterfly",
    )
    checks = excesses.unpivot(
        [*CURVE_KEY, "side", "k"], ["vertical", "butterfly"], "kind", "excess"
    )
    return checks.where(F.col("excess") > tolerance)


def _interpolate_iv_at_delta(side: str, target_delta: float) -> Column:
    """Build an aggregate that linearly interpolates one side's IV between the points bracketing an absolute delta."""
    abs_delta = F.when(F.col("side") == side, F.col("size"))
    below = F.when(abs_delta <= target_delta, abs_delta)
    above = F.when(abs_delta >= target_delta, abs_delta)
    weight = F.coalesce(
        F.try_divide(target_delta - F.max(below), F.min(above) - F.max(below)),
        F.lit(0.0),
    )
    return (
        F.max_by("iv", below) + (F.min_by("iv", above) - F.max_by("iv", below)) * weight
    )


def _compute_skew_metrics(legs: DataFrame) -> DataFrame:
    points = (
        legs.withColumn("size", F.expr("IF(side = 'c', delta, -delta)"))
        .where(
            F.col("iv").between(*VOL_RANGE)
            & F.expr("vega > 0 AND dte BETWEEN 1 AND 730 AND size > 0 AND size < 1")
        )
        .groupBy(*CURVE_KEY, "side", "size")
        .agg(F.avg("iv").alias("iv"))
    )
    iv_exprs = [
        _interpolate_iv_at_delta(name[0], pct / 100).alias(f"{name}_{pct}")
        for pct in (25, 50)
        for name in ("call", "put")
    ]
    return (
        points.groupBy(*CURVE_KEY)
        .agg(*iv_exprs)
        .selectExpr(
            "*",
            "call_25 - put_25 AS risk_reversal",
            "(call_25 + put_25 - call_50 - put_50) / 2 AS butterfly",
        )
    )


def delta_skew(quotes: DataFrame) -> DataFrame:
    """Compute each curve's 25- and 50-delta call and put IVs, risk reversal and butterfly.

    Legs need not be paired, so out-of-the-money extracts are sufficient. Legs of equal delta are averaged into one
    point. There is no extrapolation: an IV without bracketing points is null, as is any metric derived from it.
    """
    return first_legs(quotes, then=_compute_skew_metrics)


def model_free_variance(quotes: DataFrame, rate: float = RISK_FREE_RATE) -> DataFrame:
    """Compute the variance swap rate and ATM volatility of each unexpired curve with at least two priced pairs.

    The swap is replicated with the out-of-the-money option (the cheaper leg) at each strike, weighted by the strike
    interval divided by the squared strike. There is no extrapolation beyond the outermost strikes.
    """
    otm_price = F.when(
        F.expr(BOTH_LEGS_PRICED), F.expr("least(bid_c + ask_c, bid_p + ask_p) / 2")
    ).alias("price")
    unexpired_pairs = pair_legs(usable_quotes(quotes)).where("expiration_date > c_date")
    pairs = materialize(
        unexpired_pairs.select(*CURVE_KEY, "k", "s", "tau", "ivol_mid", otm_price)
    )
    strips = (
        with_neighbours(
            pairs.where("price IS NOT NULL").select(*CURVE_KEY, "k", "price"),
            CURVE_KEY,
            ["k"],
        )
        .withColumn(
            "width",
            F.expr("coalesce((higher.k - lower.k) / 2, higher.k - k, k - lower.k)"),
        )
        .groupBy(*CURVE_KEY)
        .agg(
            *map(
                F.expr,
                [
                    "count(*) n_points",
                    "min(k) k_min",
                    "max(k) k_max",
                    "sum(width * price / (k * k)) strip",
                ],
            )
        )
    )
    years_to_expiry = F.datediff("expiration_date", "c_date") / DAYS_PER_YEAR
    swap_var = 2 * F.exp(rate * years_to_expiry) / years_to_expiry * F.col("strip")
    swaps = strips.where("n_points >= 2").withColumns(
        {"swap_var": swap_var, "swap_vol": F.sqrt(swap_var)}
    )
    return swaps.drop("strip").join(
        atm_vol(pairs).select(*CURVE_KEY, "iv_atm"), list(CURVE_KEY)
    )
