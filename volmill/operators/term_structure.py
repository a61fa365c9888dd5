"""At-the-money volatility term structure per underlying and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volmill.schemas import DAY_KEY, MATURITIES

LADDER_DEPTH = 5
TENORS = (30, 60, 90, 180)
VARIANCE_TOLERANCE = 1e-12


def _expiry_window() -> WindowSpec:
    return Window.partitionBy(*DAY_KEY).orderBy("expiration_date")


def rank_maturities(curves: DataFrame) -> DataFrame:
    """Add ``maturity_rank``: 1 for the nearest expiry of each underlying and day, then 2 and so on."""
    return curves.withColumn("maturity_rank", F.row_number().over(_expiry_window()))


def front_maturities(atm: DataFrame, depth: int = LADDER_DEPTH) -> DataFrame:
    """Return the maturity ladder: the ``depth`` nearest expiries per underlying and day."""
    return (
        rank_maturities(atm)
        .where(F.col("maturity_rank") <= depth)
        .select(*MATURITIES.names)
    )


def maturity_matrix(ladder: DataFrame, depth: int = LADDER_DEPTH) -> DataFrame:
    """Pivot the maturity ladder to wide format and add the IV spread between its first two expiries."""
    rank = F.col("maturity_rank")
    iv_exprs = [
        F.max(F.when(rank == n, F.col("iv_atm"))).alias(f"iv_{n}")
        for n in range(1, depth + 1)
    ]
    pivoted = ladder.groupBy(*DAY_KEY).agg(
        F.min("expiration_date").alias("front_expiry"), *iv_exprs
    )
    return pivoted.withColumn("term_spread", F.expr("iv_2 - iv_1"))


def constant_maturity_wide(atm: DataFrame, tenors: Sequence[int] = TENORS) -> DataFrame:
    """Return one row per underlying and day, with ``iv_<T>`` and ``bracketed_<T>`` for each tenor of T days.

    Total variance is interpolated between the expiries that bracket a tenor. Before the first expiry and after the
    last, volatility is extrapolated flat and ``bracketed_<T>`` is false.
    """
    dte = F.datediff("expiration_date", "c_date")
    agg_exprs = []
    for tenor in tenors:
        dte_below = F.when(dte <= tenor, dte)
        dte_above = F.when(dte >= tenor, dte)
        near_dte = F.max(dte_below)
        near_iv = F.max_by("iv_atm", dte_below)
        far_dte = F.min(dte_above)
        far_iv = F.min_by("iv_atm", dte_above)
        near_var = near_iv * near_iv * near_dte
        far_var = far_iv * far_iv * far_dte
        total_var = near_var + F.try_divide(
            (far_var - near_var) * (tenor - near_dte), far_dte - near_dte
        )
        agg_exprs += [
            F.coalesce(F.sqrt(total_var / tenor), near_iv, far_iv).alias(f"iv_{tenor}"),
            (near_dte.isNotNull() & far_dte.isNotNull()).alias(f"bracketed_{tenor}"),
        ]
    return (
        atm.where((F.col("iv_atm") > 0) & (dte > 0)).groupBy(*DAY_KEY).agg(*agg_exprs)
    )


def constant_maturity_vol(atm: DataFrame, tenors: Sequence[int] = TENORS) -> DataFrame:
    """Return constant-maturity volatility in long format, with one row per underlying, day and tenor."""
    tenor_structs = [
        F.expr(f"struct({t} AS tenor_days, iv_{t} AS iv, bracketed_{t} AS bracketed)")
        for t in tenors
    ]
    return constant_maturity_wide(atm, tenors).select(
        *DAY_KEY, F.inline(F.array(*tenor_structs))
    )


def tenor_series(atm: DataFrame, tenor: int = 30) -> DataFrame:
    """Return each underlying's daily ``iv`` at a fixed tenor."""
    return constant_maturity_wide(atm, [tenor]).select(
        *DAY_KEY, F.col(f"iv_{tenor}").alias("iv")
    )


def forward_vol(atm: DataFrame) -> DataFrame:
    """Compute forward volatility between adjacent expiries, flagging calendar arbitrage where total variance falls."""
    near_var = F.expr("iv_atm * iv_atm * tau")
    far_var = F.lead(near_var).over(_expiry_window())
    tau_diff = F.lead("tau").over(_expiry_window()) - F.col("tau")
    is_increasing = (tau_diff > 0) & (far_var > near_var + VARIANCE_TOLERANCE)
    return atm.select(
        *DAY_KEY,
        F.col("expiration_date").alias("near_expiry"),
        F.lead("expiration_date").over(_expiry_window()).alias("far_expiry"),
        F.when(is_increasing, F.sqrt((far_var - near_var) / tau_diff)).alias(
            "forward_vol"
        ),
        (far_var < near_var - VARIANCE_TOLERANCE).alias("calendar_arbitrage"),
    ).where("far_expiry IS NOT NULL")
