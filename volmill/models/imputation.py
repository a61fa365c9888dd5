"""Impute implied volatility that is missing from the vendor data.

Two estimates of a quote's log volatility are blended:

* Neighbour estimate: a smile pooled over all curves, plus the level of the quote's own curve. A sparse curve's
  level is shrunk towards that of the underlying's day, the underlying and the whole market, in that order.
* Price estimate: implied from the quote's own price with Black-Scholes. Its weight is fitted per price precision band.

Every tenth complete quote is held out, and its volatility is masked before fitting.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volmill.functions.black_scholes import VOL_RANGE
from volmill.functions.numeric import clamp, finite_or_null, square
from volmill.models.implied_vol import live_options, mid_price_vol
from volmill.operators.gathering import materialize_by_curve
from volmill.operators.pairs import DAYS_PER_YEAR
from volmill.schemas import CURVE_KEY, DAY_KEY
from volmill.sources.scratch import materialize

HOLDOUT_EVERY = 10
# Weight of the parent level in the hierarchical shrinkage, as a pseudo-count of quotes.
PRIOR_WEIGHT = 0.25
# The pooled smile is extrapolated flat beyond this value of log-moneyness / sqrt(years to expiry).
MAX_SMILE_MONEYNESS = 1.5
FALLBACK_VOL = 0.3


def _build_examples(quotes: DataFrame) -> DataFrame:
    role = (
        F.when(~F.col("iv").between(*VOL_RANGE).eqNullSafe(True), "missing")
        .when(F.col("ingest_seq") % HOLDOUT_EVERY == 0, "holdout")
        .otherwise("training")
    )
    moneyness = F.expr("ln(price_strike) - ln(underlying_price)") / F.sqrt(
        F.col("dte") / DAYS_PER_YEAR
    )
    # The bid-ask spread plus one cent, converted to volatility points, on a log2 scale.
    log_vol_spread = F.log2(
        F.try_divide(F.expr("ask - bid + 0.01"), finite_or_null("vega"))
    )
    return live_options(quotes.dropna(subset=list(CURVE_KEY))).select(
        "ingest_seq",
        *CURVE_KEY,
        role.alias("role"),
        F.when(role == "holdout", F.col("iv")).alias("actual_iv"),
        F.when(role == "training", F.log("iv")).alias("y"),
        clamp(moneyness, -MAX_SMILE_MONEYNESS, MAX_SMILE_MONEYNESS).alias("z"),
        F.log(mid_price_vol()).alias("y_price"),
        F.rint(
            clamp(F.coalesce(finite_or_null(log_vol_spread), F.lit(8.0)), -8.0, 8.0)
        ).alias("band"),
    )


def _curve_moments(examples: DataFrame) -> DataFrame:
    """Compute the means and centred sums of products of each curve's training quotes."""
    features = examples.withColumn("z", F.expr("IF(y IS NULL, NULL, z)")).withColumn(
        "q", square("z")
    )
    products = [
        f"covar_pop({a}, {b}) * count(y) AS {a}{b}"
        for a, b in ("zz", "zq", "qq", "zy", "qy")
    ]
    means = [f"avg({name}) AS {name}" for name in "yzq"]
    return features.groupBy(*CURVE_KEY).agg(
        *map(F.expr, ["count(y) AS n", "sum(exp(y)) AS iv_sum", *means, *products])
    )


def _shrink_to_prior(prior: Column, total: Column, n: Column) -> Column:
    return (F.coalesce(total, F.lit(0.0)) + PRIOR_WEIGHT * prior) / (n + PRIOR_WEIGHT)


def _with_neighbour_estimate(examples: DataFrame) -> DataFrame:
    """Add ``y_near`` and ``baseline_iv``. Training quotes get a leave-one-out estimate."""
    curves = materialize(_curve_moments(examples))
    stat_exprs = (
        "zz",
        "zq",
        "qq",
        "zy",
        "qy",
        "n",
        "iv_sum",
        "n * y",
        "n * z",
        "n * q",
    )
    zz, zq, qq, zy, qy, n, iv_sum, y_sum, z_sum, q_sum = curves.selectExpr(
        *(f"coalesce(sum({expr}), 0)" for expr in stat_exprs)
    ).first()
    skew, curvature = np.linalg.solve(
        [[zz + 1e-6, zq], [zq, qq + 1e-6]], [zy, qy]
    ).tolist()
    market_level = (
        F.lit((y_sum - skew * z_sum - curvature * q_sum) / n)
        if n
        else F.log(F.lit(FALLBACK_VOL))
    )

    curves = curves.withColumn(
        "total", F.col("n") * (F.col("y") - skew * F.col("z") - curvature * F.col("q"))
    )
    underlying_stats = curves.groupBy("stocks_id").agg(
        _shrink_to_prior(market_level, F.sum("total"), F.sum("n")).alias("usual_level"),
        F.nvl(
            F.try_divide(F.sum("iv_sum"), F.sum("n")),
            F.lit(iv_sum / n if n else FALLBACK_VOL),
        ).alias("baseline_iv"),
    )
    daily_stats = curves.groupBy(*DAY_KEY).agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")
    )
    day_level = _shrink_to_prior(
        F.col("usual_level"), F.col("total"), F.col("n")
    ).alias("day_level")
    daily_stats = daily_stats.join(underlying_stats, "stocks_id").select(
        *DAY_KEY, day_level, "baseline_iv"
    )
    levels = curves.select(*CURVE_KEY, "n", "total").join(daily_stats, list(DAY_KEY))

    smile = skew * F.col("z") + curvature * square("z")
    leave_one_out_total = F.col("total") - F.coalesce(F.col("y") - smile, F.lit(0.0))
    leave_one_out_count = F.col("n") - F.isnotnull("y").cast("int")
    y_near = smile + _shrink_to_prior(
        F.col("day_level"), leave_one_out_total, leave_one_out_count
    )
    return examples.join(materialize(levels), list(CURVE_KEY)).withColumn(
        "y_near", y_near
    )


def impute_missing_iv(quotes: DataFrame) -> DataFrame:
    """Predict the volatility of each 'missing' and 'holdout' quote. ``quotes`` must already be deduplicated.

    ``baseline_iv`` is the mean volatility of the underlying's training quotes, used as a benchmark for the model.
    """
    estimates = _with_neighbour_estimate(materialize_by_curve(quotes, _build_examples))
    diff = F.expr("y_price - y_near")
    price_weight = clamp(
        F.try_divide(F.sum(diff * F.expr("y - y_near")), F.sum(diff * diff)), 0.0, 1.0
    )
    band_weights = materialize(
        estimates.where("role = 'training'")
        .groupBy("band")
        .agg(price_weight.alias("trust"))
    )
    blended = F.col("y_near") + F.coalesce(F.col("trust") * diff, F.lit(0.0))
    return (
        estimates.where("role <> 'training'")
        .join(band_weights, "band", "left")
        .withColumn("predicted_iv", clamp(F.exp(blended), *VOL_RANGE))
        .select("ingest_seq", "role", "actual_iv", "predicted_iv", "baseline_iv")
    )


def holdout_errors(predictions: DataFrame) -> DataFrame:
    """Return a single row with the holdout count and the mean absolute errors of the model and the baseline."""
    return predictions.selectExpr(
        "count(actual_iv) AS n_holdout",
        "avg(abs(predicted_iv - actual_iv)) AS model_error",
        "avg(abs(baseline_iv - actual_iv)) AS baseline_error",
    )
