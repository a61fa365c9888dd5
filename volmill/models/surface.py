"""A volatility surface per underlying and day that is free of static arbitrage by construction.

The model is SSVI (Gatheral and Jacquier, "Arbitrage-free SVI volatility surfaces", 2014). At log-forward-
moneyness ``m`` an expiry has the total variance

    theta / 2 * (1 + rho * phi * m + sqrt((phi * m + rho)^2 + 1 - rho^2)),  phi = eta / sqrt(theta * (1 + theta))

Each expiry has its own at-the-money total variance ``theta``; ``rho`` and ``eta`` are shared. There is no
calendar arbitrage if ``theta`` is non-decreasing in maturity, and no butterfly arbitrage if both wings,
``eta * (1 + rho)`` and ``eta * (1 - rho)``, are at most 2. Calibration enforces these constraints at every step.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volmill.functions import ColumnOrName, to_column
from volmill.functions.black_scholes import RISK_FREE_RATE
from volmill.functions.numeric import square
from volmill.models.batches import flatten, list_column, struct_column
from volmill.models.split_fit import PART_SIZE, split_into_parts, refine_until_converged
from volmill.operators.pairs import DAYS_PER_YEAR
from volmill.schemas import CURVE_KEY, DAY_KEY
from volmill.sources.scratch import ScratchSpace

WING_RANGE = (1e-3, 2.0)
# Weak L2 regularization towards USUAL_WING determines the wings when a day's quotes do not constrain them.
USUAL_WING, WING_PULL = 0.5, 1e-7
# Quotes whose absolute volatility residual exceeds this threshold are downweighted.
OUTLIER_SCALE = 0.01
# A surface has converged when a step's predicted relative loss reduction is below MIN_GAIN.
MIN_GAIN, NEGLIGIBLE_LOSS = 1e-6, 1e-16
MAX_STEPS_IN_MEMORY = 2000
# Per-point derivatives of model volatility, and the residual. A step needs only their cross-product sums per expiry.
TERMS = ("by_level", "by_right", "by_left", "error")
PARAMETER_SCHEMA = "days int, theta double, right double, left double"


def surface_vol(x: ColumnOrName, rate: float = RISK_FREE_RATE) -> Column:
    """Evaluate the fitted volatility of a ``calibrate_surfaces`` row at log-moneyness ``x = ln(strike / spot)``."""
    theta = F.col("theta")
    rho = F.col("rho")
    tau = F.col("tau")
    phi_m = F.col("eta") * (to_column(x) - rate * tau) / F.sqrt(theta * (1 + theta))
    return F.sqrt(
        theta
        / tau
        / 2
        * (1 + rho * phi_m + F.sqrt(square(phi_m + rho) + 1 - rho * rho))
    )


def _terms(
    wings: np.ndarray,
    theta: np.ndarray,
    days: np.ndarray,
    m: np.ndarray,
    iv: np.ndarray,
    weight: np.ndarray,
):
    """Compute each point's derivatives and residual (``TERMS``) and its Huber weight at the given parameters."""
    scaled_m = m / np.sqrt(theta * (1 + theta))
    half_variance = theta / (days / DAYS_PER_YEAR) / 2
    rho_phi_m = (wings[0] - wings[1]) / 2 * scaled_m
    phi_m = (wings[0] + wings[1]) / 2 * scaled_m
    root = np.sqrt(1 + 2 * rho_phi_m + phi_m * phi_m)
    model_iv = np.sqrt(half_variance * (1 + rho_phi_m + root))
    wing_grads = [
        half_variance * scaled_m / (4 * model_iv * root) * (phi_m + sign * (1 + root))
        for sign in (1, -1)
    ]
    level_grad = model_iv - (wings * wing_grads).sum(axis=0) * (1 + 2 * theta) / (
        1 + theta
    )
    return [level_grad, *wing_grads, iv - model_iv], weight / np.maximum(
        np.abs(iv - model_iv) / OUTLIER_SCALE, 1.0
    )


def _isotonic_regression(
    values: np.ndarray, weights: np.ndarray, group: np.ndarray
) -> np.ndarray:
    """Fit the closest non-decreasing sequence within each group by pooling adjacent violators (PAVA)."""
    is_pool_start = np.ones(len(values), dtype=bool)
    while True:
        pool = np.cumsum(is_pool_start) - 1
        pooled = (np.bincount(pool, weights * values) / np.bincount(pool, weights))[
            pool
        ]
        violations = (pooled[1:] < pooled[:-1]) & (group[1:] == group[:-1])
        if not violations.any():
            return pooled
        is_pool_start[1:] &= ~violations


def _step_wings(wings: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Take a box-constrained Gauss-Newton step for each surface's wings. If one hits a bound, re-solve the other."""
    diag = [sums[0, 0] + WING_PULL, sums[1, 1] + WING_PULL]
    cross = sums[0, 1]
    rhs = sums[:, 2] + WING_PULL * (USUAL_WING - wings)
    updated = wings.copy()
    updated[1] = np.clip(
        wings[1] + (rhs[1] * diag[0] - rhs[0] * cross) / (diag[0] * diag[1] - cross**2),
        *WING_RANGE,
    )
    for i, j in ((0, 1), (1, 0), (0, 1)):
        step = (rhs[i] - cross * (updated[j] - wings[j])) / diag[i]
        updated[i] = np.clip(wings[i] + step, *WING_RANGE)
    return updated


def _step(surface: np.ndarray, theta: np.ndarray, wings: np.ndarray, sums: np.ndarray):
    """Compute each expiry's next parameters and its surface's convergence flag from the cross-product ``sums``."""
    level_hess = sums[0, 0]
    starts = np.flatnonzero(np.diff(surface, prepend=-1))
    n_expiries = np.diff(starts, append=len(surface))
    # Eliminate the per-expiry levels (Schur complement), so the wings fit only what a level change cannot explain.
    schur = np.add.reduceat(
        sums[1:3, 1:] - sums[1:3, :1] * sums[:1, 1:] / level_hess, starts, axis=2
    )
    wing_step = (
        np.repeat(_step_wings(wings[:, starts], schur), n_expiries, axis=1) - wings
    ) / 2
    scale = np.clip(
        1 + (sums[0, 3] - (sums[0, 1:3] * wing_step).sum(axis=0)) / level_hess, 0.1, 10
    )
    level = _isotonic_regression(np.sqrt(theta) * scale, level_hess / theta, surface)

    step = np.vstack([level / np.sqrt(theta) - 1, wing_step])
    gain = np.add.reduceat(np.einsum("ie,ije,je->e", step, sums[:3, :3], step), starts)
    converged = gain <= MIN_GAIN * np.add.reduceat(sums[3, 3], starts) + NEGLIGIBLE_LOSS
    return level**2, wings + wing_step, np.repeat(converged, n_expiries)


def fit_surfaces(
    surface: np.ndarray,
    days: np.ndarray,
    m: np.ndarray,
    iv: np.ndarray,
    weight: np.ndarray,
):
    """Fit a batch of surfaces in memory. Points must be sorted by surface and expiry.

    Returns, for each expiry, the index of its first point, its ``theta`` and its surface's wings.
    """
    is_expiry_start = np.append(True, (np.diff(surface) != 0) | (np.diff(days) != 0))
    offsets = np.flatnonzero(is_expiry_start)
    expiry = np.cumsum(is_expiry_start) - 1
    # Initialize from each expiry's median volatility so that gross outliers are downweighted from the first step.
    median_idx = offsets + (np.bincount(expiry) - 1) // 2
    theta = (
        iv[np.lexsort((iv, expiry))][median_idx] ** 2 * days[offsets] / DAYS_PER_YEAR
    )
    theta = _isotonic_regression(theta, np.bincount(expiry, weight), surface[offsets])
    wings = np.full((2, len(offsets)), USUAL_WING)
    is_active = np.ones(len(offsets), bool)
    rows = np.arange(len(surface))
    for _ in range(MAX_STEPS_IN_MEMORY):
        rows = rows[is_active[expiry[rows]]]
        active = np.flatnonzero(is_active)
        if not len(active):
            break
        expiry_idx = expiry[rows]
        terms, huber_w = _terms(
            wings[:, expiry_idx],
            theta[expiry_idx],
            days[rows],
            m[rows],
            iv[rows],
            weight[rows],
        )
        starts = np.flatnonzero(is_expiry_start[rows])
        sums = np.array(
            [[np.add.reduceat(huber_w * a * b, starts) for b in terms] for a in terms]
        )
        next_theta, next_wings, converged = _step(
            surface[offsets[active]], theta[active], wings[:, active], sums
        )
        is_active[active] = ~converged
        theta[is_active], wings[:, is_active] = (
            next_theta[~converged],
            next_wings[:, ~converged],
        )
    return offsets, theta, wings


def _initial_surfaces(parts: DataFrame) -> DataFrame:
    """Initialize each expiry's parameters by averaging the per-part fits, keeping the surface arbitrage-free."""

    @F.arrow_udf(f"array<struct<{PARAMETER_SCHEMA}>>")
    def fit_parts(batch: pa.Array) -> pa.Array:
        surface, points = flatten(batch)
        offsets, theta, (right, left) = fit_surfaces(surface, **points)
        expiries = struct_column(
            days=points["days"][offsets], theta=theta, right=right, left=left
        )
        return list_column(surface[offsets], expiries, len(batch))

    fitted = parts.select(*DAY_KEY, F.inline(fit_parts("points")))
    surface_window = Window.partitionBy(*DAY_KEY)
    means = fitted.groupBy(*DAY_KEY, "days").agg(
        *(F.avg(name).alias(name) for name in ("theta", "right", "left"))
    )
    wings = {name: F.avg(name).over(surface_window) for name in ("right", "left")}
    return means.withColumns(
        {"theta": F.max("theta").over(surface_window.orderBy("days")), **wings}
    )


def _evaluate_surfaces(points: DataFrame, expiries: DataFrame) -> DataFrame:
    """Compute each expiry's RMSE and next step, pre-aggregating all points by expiry before grouping by surface."""

    @F.arrow_udf(", ".join(f"{name} double" for name in (*TERMS, "trust")))
    def compute_terms(point: pa.Array) -> pa.Array:
        right, left, *values = (field.to_numpy() for field in point.flatten())
        terms, huber_w = _terms(np.array([right, left]), *values)
        return struct_column(**dict(zip(TERMS, terms, strict=True)), trust=huber_w)

    @F.arrow_udf(f"array<struct<next struct<{PARAMETER_SCHEMA}>, converged boolean>>")
    def compute_step(batch: pa.Array) -> pa.Array:
        surface, cols = flatten(batch)
        sums = np.stack(cols["sums"], axis=1).reshape(len(TERMS), len(TERMS), -1)
        theta, (right, left), converged = _step(
            surface, cols["theta"], np.array([cols["right"], cols["left"]]), sums
        )
        parameters = struct_column(
            days=cols["days"], theta=theta, right=right, left=left
        )
        return list_column(
            surface, struct_column(next=parameters, converged=converged), len(batch)
        )

    point = F.struct("right", "left", "theta", "days", "m", "iv", "weight")
    sums = [F.expr(f"sum(own.trust * own.{a} * own.{b})") for a in TERMS for b in TERMS]
    rmse = F.sqrt(F.avg(square("own.error"))).alias("rmse")
    expiry = F.struct("days", "theta", "right", "left", "n_points", "rmse", "sums")
    return (
        points.join(expiries, [*DAY_KEY, "days"])
        .withColumn("own", compute_terms(point))
        .groupBy(*expiries.columns)
        .agg(F.expr("count(*) AS n_points"), rmse, F.array(*sums).alias("sums"))
        .groupBy(*DAY_KEY)
        .agg(F.sort_array(F.collect_list(expiry)).alias("expiry"))
        .withColumn("step", compute_step("expiry"))
        .select(*DAY_KEY, F.inline(F.arrays_zip("expiry", "step")))
        .select(*DAY_KEY, "expiry.*", "step.*")
        .drop("sums")
    )


def calibrate_surfaces(
    pairs: DataFrame, rate: float = RISK_FREE_RATE, part_size: int = PART_SIZE
) -> DataFrame:
    """Calibrate SSVI surfaces and return one row per unexpired curve, with parameters and fit error over all its pairs.

    ``tau`` is the calendar time to expiry, ``iv_forward`` the fitted volatility at the forward, ``rmse`` the root
    mean squared volatility error, and ``converged`` the convergence flag. Evaluate a row at any strike with
    ``surface_vol``.
    """
    days = F.datediff("expiration_date", "c_date")
    # Inverse-variance weight: the half spread, in volatility points, is combined with a model error of about one point.
    weight = 1 / (
        1 + square(F.least(F.coalesce("half_spread_norm", F.lit(1.0)), F.lit(100.0)))
    )
    values = {
        "days": days,
        "m": F.col("x") - rate * days / DAYS_PER_YEAR,
        "iv": F.col("ivol_mid"),
        "weight": weight,
    }
    with ScratchSpace(pairs.sparkSession) as scratch:
        points = scratch.table(
            pairs.where(days > 0).withColumns(values).select(*DAY_KEY, *values)
        )
        initial_fits = scratch.table(
            _initial_surfaces(split_into_parts(points, DAY_KEY, part_size, scratch))
        )
        fitted = refine_until_converged(
            initial_fits, DAY_KEY, lambda df: _evaluate_surfaces(points, df), scratch
        )
    curves = fitted.withColumns(
        {
            "expiration_date": F.date_add("c_date", "days"),
            "tau": F.col("days") / DAYS_PER_YEAR,
        }
    )
    exprs = [
        "(right - left) / (right + left) AS rho",
        "(right + left) / 2 AS eta",
        "sqrt(theta / tau) AS iv_forward",
    ]
    return curves.selectExpr(
        *CURVE_KEY, "tau", "theta", *exprs, "n_points", "rmse", "converged"
    )
