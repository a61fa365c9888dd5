"""Mark-to-model option valuation using fitted volatility curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.functions.black_scholes import (
    RISK_FREE_RATE,
    VOL_RANGE,
    normal_cdf_expr,
    normal_pdf_expr,
)
from volmill.functions.numeric import clamp
from volmill.operators.curves import NEAR_THE_MONEY, header_iv
from volmill.schemas import CURVE_KEY, LEG_KEY


def mark_to_curve(
    legs: DataFrame, headers: DataFrame, rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Compute the Black-Scholes price and greeks of each near-the-money leg at its curve's fitted volatility.

    Vega is per volatility point. ``edge`` is the model price's distance above the ask or, if negative, below the bid.
    It is null for legs without a valid bid and ask. Curves with a null slope are skipped.
    """
    model_inputs = (
        legs.select(*LEG_KEY, "bid", "ask")
        .join(headers.where("slope IS NOT NULL"), list(CURVE_KEY))
        .withColumns(
            {
                "x": F.log(F.try_divide("k", "s")),
                "sign": F.expr("IF(side = 'c', 1, -1)"),
            }
        )
        .where(F.abs("x") <= NEAR_THE_MONEY)
        .withColumn("model_iv", clamp(header_iv("x"), *VOL_RANGE))
        .withColumns(
            {"deviation": F.expr("model_iv * sqrt(tau)"), "growth": rate * F.col("tau")}
        )
        .withColumn("d1", F.expr("(growth - x) / deviation + deviation / 2"))
    )
    normal_terms = {
        "n1": normal_cdf_expr(F.expr("sign * d1")),
        "n2": normal_cdf_expr(F.expr("sign * (d1 - deviation)")),
        "bell": normal_pdf_expr("d1"),
    }
    priced = model_inputs.withColumns(normal_terms).withColumn(
        "model_price", F.expr("sign * (s * n1 - k * exp(-growth) * n2)")
    )
    return priced.selectExpr(
        *LEG_KEY,
        "model_iv",
        "model_price",
        "sign * n1 AS model_delta",
        "bell / (s * deviation) AS model_gamma",
        "s * bell * sqrt(tau) / 100 AS model_vega",
        "IF(0 < bid AND bid <= ask, greatest(model_price - ask, 0) + least(model_price - bid, 0), NULL) AS edge",
    )
