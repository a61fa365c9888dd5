"""Anomaly scoring for quotes that pass the quality filters but are likely to be wrong.

Each leg of each call-put pair is compared with related quotes on five metrics:

* ``strike``: its volatility against its curve's level and the underlying's median skew.
* ``expiry``: its curve's offset from that day's other expiries, against the same offset on neighbouring days.
* ``day``: that day's level against the underlying's neighbouring days.
* ``price``: its pair's put-call parity against the rest of the curve, which detects stale prices.
* ``spot``: its spot price against the daily median.

The centre and spread of each metric are then estimated per tenor and moneyness cohort. Medians and quantiles
are used throughout so that outliers do not distort the baseline they are scored against.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volmill.functions import ColumnOrName
from volmill.functions.black_scholes import RISK_FREE_RATE
from volmill.functions.numeric import clamp
from volmill.operators.gathering import materialize_by_curve
from volmill.operators.pairs import SIDES, pair_legs, usable_quotes
from volmill.schemas import CURVE_KEY, DAY_KEY
from volmill.sources.scratch import materialize

# Minimum spread per metric, so that negligible deviations are not flagged in low-variance cohorts.
NOISE_FLOORS = {
    "strike": 0.01,
    "expiry": 0.02,
    "day": 0.03,
    "price": 0.02,
    "spot": 0.002,
}
ANOMALY_THRESHOLD = 6.0
NEIGHBOURING_DAYS = 3
# The skew is extrapolated flat beyond this value of log-moneyness / sqrt(years to expiry).
MAX_SKEW_MONEYNESS = 1.5
# The distance between the 10% and the 90% quantile of a normal distribution, in standard deviations.
DECILE_RANGE = 2.563
COHORT_KEY = ("tenor_band", "moneyness_band")


def _median(value: ColumnOrName) -> Column:
    return F.percentile_approx(value, 0.5, 1000)


def _rolling_median(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return the centred rolling median of a daily value."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("c_date")
        .rowsBetween(-NEIGHBOURING_DAYS, NEIGHBOURING_DAYS)
    )
    return _median(value).over(window)


def _paired_legs(quotes: DataFrame) -> DataFrame:
    leg_structs = ", ".join(
        f"struct('{side}' AS side, ingest_seq_{side} AS ingest_seq, iv_{side} AS iv, s_{side} AS s)"
        for side in SIDES
    )
    parity_spot = (
        f"(bid_c + ask_c - bid_p - ask_p) / 2 + k * exp(-{RISK_FREE_RATE} * tau)"
    )
    # Down-weight price errors for options with high time value or wide bid-ask spreads.
    time_value = "100 * (vega_c + vega_p) / 2 * ivol_mid"
    spreads = "abs(ask_c - bid_c) + abs(ask_p - bid_p)"
    return (
        pair_legs(usable_quotes(quotes))
        .selectExpr(
            *CURVE_KEY,
            "k",
            "dte",
            f"least(greatest(x / sqrt(tau), -{MAX_SKEW_MONEYNESS}), {MAX_SKEW_MONEYNESS}) AS moneyness",
            f"{parity_spot} AS implied_spot",
            f"{time_value} + 10 * ({spreads}) AS price_scale",
            f"inline(array({leg_structs}))",
        )
        .withColumn("log_iv", F.log(F.greatest("iv", F.lit(1e-3))))
    )


def _deviations(legs: DataFrame) -> DataFrame:
    """Return each leg with its cohort, its expected volatility and one deviation column per metric.

    Legs are only grouped and joined on the curve key, so with bucketed input only one row per curve is shuffled.
    """
    slopes = materialize(
        legs.groupBy(*CURVE_KEY).agg(F.regr_slope("log_iv", "moneyness").alias("slope"))
    )
    skews = materialize(
        slopes.groupBy("stocks_id").agg(
            F.coalesce(_median("slope"), F.lit(0.0)).alias("skew")
        )
    )
    legs_with_skew = legs.join(
        slopes.select(*CURVE_KEY).join(skews, "stocks_id"), list(CURVE_KEY)
    )
    level = F.expr("log_iv - skew * moneyness")
    curve_stats = materialize(
        legs_with_skew.groupBy(*CURVE_KEY).agg(
            F.first("skew").alias("skew"),
            _median(level).alias("curve_level"),
            _median("implied_spot").alias("curve_implied_spot"),
            _median("s").alias("curve_spot"),
        )
    )
    daily_stats = (
        curve_stats.groupBy(*DAY_KEY)
        .agg(
            _median("curve_level").alias("day_level"),
            _median("curve_spot").alias("day_spot"),
        )
        .withColumn("usual_level", _rolling_median("day_level", "stocks_id"))
    )
    offset = F.expr("curve_level - day_level")
    baselines = curve_stats.join(daily_stats, list(DAY_KEY)).withColumn(
        "expiry", offset - _rolling_median(offset, "stocks_id", "expiration_date")
    )
    return legs.join(materialize(baselines), list(CURVE_KEY)).select(
        "ingest_seq",
        *CURVE_KEY,
        "k",
        "side",
        "iv",
        F.expr("exp(curve_level + skew * moneyness) AS expected_iv"),
        F.floor(F.log2("dte")).alias("tenor_band"),
        F.rint(clamp(F.expr("2 * moneyness / exp(usual_level)"), -6.0, 6.0)).alias(
            "moneyness_band"
        ),
        (level - F.col("curve_level")).alias("strike"),
        "expiry",
        F.expr("day_level - usual_level AS day"),
        F.expr("try_divide(implied_spot - curve_implied_spot, price_scale) AS price"),
        F.expr("try_divide(s - day_spot, day_spot) AS spot"),
    )


def _fit_cohort_stats(deviations: DataFrame) -> DataFrame:
    """Estimate the centre and spread of each metric per cohort. The quality filters leave at most 130 cohorts."""
    agg_exprs = []
    for name, floor in NOISE_FLOORS.items():
        quantiles = F.percentile_approx(name, [0.1, 0.5, 0.9], 1000)
        spread = F.greatest((quantiles[2] - quantiles[0]) / DECILE_RANGE, F.lit(floor))
        agg_exprs += [
            quantiles[1].alias(f"{name}_centre"),
            spread.alias(f"{name}_spread"),
        ]
    return deviations.groupBy(*COHORT_KEY).agg(*agg_exprs)


def quote_anomaly_scores(
    quotes: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per paired leg, with a robust z-score for each metric.

    ``score`` is the largest absolute z-score and ``reason`` is its metric. ``is_anomaly`` is true above ``threshold``.
    """
    deviations = _deviations(materialize_by_curve(_paired_legs(quotes)))
    z_scores = [
        F.expr(f"({name} - {name}_centre) / {name}_spread AS z_{name}")
        for name in NOISE_FLOORS
    ]
    scored = deviations.join(
        materialize(_fit_cohort_stats(deviations)), list(COHORT_KEY)
    ).select("ingest_seq", *CURVE_KEY, "k", "side", "iv", "expected_iv", *z_scores)
    abs_z_scores = {name: F.abs(f"z_{name}") for name in NOISE_FLOORS}
    reason = F.coalesce(
        *(F.when(abs_z == F.col("score"), name) for name, abs_z in abs_z_scores.items())
    )
    return scored.withColumn("score", F.greatest(*abs_z_scores.values())).withColumns(
        {"reason": reason, "is_anomaly": F.col("score") > threshold}
    )
