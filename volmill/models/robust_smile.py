"""Linear fit of the volatility smile, using Huber loss to limit the influence of outlier quotes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.models.batches import flatten, struct_column
from volmill.models.split_fit import PART_SIZE, split_into_parts, refine_until_converged
from volmill.operators.curves import (
    NEAR_THE_MONEY,
    atm_vol,
    scaled_moneyness,
    smile_points,
)
from volmill.schemas import CURVE_KEY
from volmill.sources.scratch import ScratchSpace

HUBER_DELTA = 0.01
MAX_STEPS = 200
# A fit has converged after IDLE_STEPS consecutive steps with a relative loss improvement below MIN_GAIN.
IDLE_STEPS, MIN_GAIN = 3, 1e-9
LOSS_TOLERANCE = 1e-20
# Huber loss has zero curvature at outliers. A small positive value keeps the Hessian non-singular.
OUTLIER_CURVATURE = 1e-6
# Without this floor, an extreme spread would give its point zero weight and could leave the fit underdetermined.
MIN_WEIGHT = 1e-100
LOG_STEP_RANGE = (-40.0, 10.0)


@dataclass(frozen=True)
class Points:
    """A batch of points from multiple curves. ``curve`` holds contiguous zero-based curve indices."""

    curve: np.ndarray
    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-point values by curve."""
        return np.bincount(self.curve, values)

    def on(self, lines: np.ndarray) -> np.ndarray:
        """Evaluate each curve's line at its points. ``lines`` has a row of intercepts and a row of slopes."""
        return lines[0][self.curve] + lines[1][self.curve] * self.x

    def of(self, curve_mask: np.ndarray) -> "Points":
        """Return the points of the curves selected by ``curve_mask``, with the curves reindexed."""
        mask = curve_mask[self.curve]
        return Points(
            (np.cumsum(curve_mask) - 1)[self.curve[mask]],
            self.x[mask],
            self.y[mask],
            self.weight[mask],
        )

    def loss(self, lines: np.ndarray, delta: float) -> np.ndarray:
        """Compute each curve's weighted mean Huber loss."""
        abs_error = np.abs(self.y - self.on(lines))
        point_loss = np.where(
            abs_error <= delta,
            abs_error * abs_error / 2,
            delta * (abs_error - delta / 2),
        )
        return self.total(self.weight * point_loss) / self.total(self.weight)

    def newton(self, neg_grad: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Solve each curve's Newton system for intercept and slope, centring ``x`` for numerical stability."""
        centre = self.total(curvature * self.x) / self.total(curvature)
        offset = self.x - centre[self.curve]
        level = self.total(neg_grad) / self.total(curvature)
        slope = self.total(
            (neg_grad - curvature * level[self.curve]) * offset
        ) / self.total(curvature * offset**2)
        return np.array([level - slope * centre, slope])


def _newton_step(points: Points, lines: np.ndarray, delta: float) -> np.ndarray:
    """Take one Newton step with exact line search. The loss is piecewise quadratic, so few steps are needed."""
    residual = points.y - points.on(lines)
    magnitude = np.maximum(np.abs(residual), delta)
    curvature = points.weight * np.where(
        magnitude > delta, OUTLIER_CURVATURE * delta / magnitude, 1.0
    )
    direction = points.newton(
        points.weight * np.clip(residual, -delta, delta), curvature
    )
    shift = points.on(direction)
    low, high = (np.full(lines.shape[1], bound) for bound in LOG_STEP_RANGE)
    for _ in range(48):
        mid = (low + high) / 2
        clipped_residual = np.clip(
            residual - np.exp(mid)[points.curve] * shift, -delta, delta
        )
        is_decreasing = points.total(points.weight * clipped_residual * shift) > 0
        low = np.where(is_decreasing, mid, low)
        high = np.where(is_decreasing, high, mid)
    return lines + np.exp(low) * direction


def fit_huber_lines(points: Points, delta: float) -> np.ndarray:
    """Fit a Huber regression line to each curve, keeping the least-squares solution where it has no outliers."""
    lines = points.newton(points.weight * points.y, points.weight)
    has_outlier = points.total(np.abs(points.y - points.on(lines)) > delta) > 0
    stalled_steps = np.where(has_outlier, 0, IDLE_STEPS)
    for _ in range(MAX_STEPS):
        is_active = stalled_steps < IDLE_STEPS
        if not is_active.any():
            break
        active_points = points.of(is_active)
        old_lines = lines[:, is_active]
        new_lines = _newton_step(active_points, old_lines, delta)
        old_loss = active_points.loss(old_lines, delta)
        new_loss = active_points.loss(new_lines, delta)
        lines[:, is_active] = np.where(new_loss <= old_loss, new_lines, old_lines)
        stalled_steps[is_active] = np.where(
            new_loss < old_loss * (1 - MIN_GAIN), 0, stalled_steps[is_active] + 1
        )
    return lines


def _initial_lines(parts: DataFrame, delta: float) -> DataFrame:
    """Initialize each curve's line by averaging its per-part fits. ``centre`` is the Huber-weighted mean of ``x``."""

    @F.arrow_udf("intercept double, slope double, centre double")
    def fit_parts(smiles: pa.Array) -> pa.Array:
        curve, fields = flatten(smiles)
        batch = Points(curve, **fields)
        # The slope is undefined when all points in a part have the same x.
        with np.errstate(divide="ignore", invalid="ignore"):
            lines = np.nan_to_num(fit_huber_lines(batch, delta), posinf=0, neginf=0)
        w = batch.weight / np.maximum(np.abs(batch.y - batch.on(lines)), delta)
        return struct_column(
            intercept=lines[0],
            slope=lines[1],
            centre=batch.total(w * batch.x) / batch.total(w),
        )

    lines = parts.select(*CURVE_KEY, fit_parts("points").alias("line")).groupBy(
        *CURVE_KEY
    )
    return lines.agg(
        *(
            F.avg(f"line.{name}").alias(name)
            for name in ("intercept", "slope", "centre")
        )
    )


def _evaluate_lines(points: DataFrame, lines: DataFrame, delta: float) -> DataFrame:
    """Compute each line's loss, convergence flag and next reweighted least squares (IRLS) step over all its points."""
    abs_err = F.abs("e")
    terms = (
        points.join(lines, list(CURVE_KEY))
        .withColumns(
            {"e": F.expr("y - intercept - slope * x"), "u": F.expr("x - centre")}
        )
        .withColumn("w", F.col("weight") * delta / F.greatest(abs_err, F.lit(delta)))
        .withColumn(
            "each",
            F.when(abs_err <= delta, abs_err * abs_err / 2).otherwise(
                delta * (abs_err - delta / 2)
            ),
        )
    )
    means = terms.groupBy(*lines.columns).agg(
        F.count("*").alias("n_points"),
        F.expr("sum(weight * each) / sum(weight) AS loss"),
        F.expr("sum(w) / sum(weight) AS hold"),
        *(
            F.expr(f"sum(w * {' * '.join(name)}) / sum(w) AS {name}")
            for name in ("u", "e", "uu", "ue")
        ),
    )
    return means.withColumn(
        "turn", F.expr("coalesce(try_divide(ue - u * e, uu - u * u), 0)")
    ).selectExpr(
        *CURVE_KEY,
        *("n_points", "intercept", "slope", "loss"),
        f"hold * (e * e + turn * (ue - u * e)) / 2 <= {MIN_GAIN} * loss + {LOSS_TOLERANCE} AS converged",
        "struct(intercept + e - turn * (centre + u) AS intercept, slope + turn AS slope, centre + u AS centre) AS next",
    )


def robust_smile_slope(
    pairs: DataFrame, delta: float = HUBER_DELTA, part_size: int = PART_SIZE
) -> DataFrame:
    """Return the intercept, slope and loss of each curve with at least three near-the-money points and varying ``x``.

    The intercept is relative to the curve's at-the-money volatility. A fit has ``converged`` when another step over
    all its points predicts a relative loss reduction below ``MIN_GAIN``. ``pairs`` is scanned more than once.
    """
    near_atm_x = F.when(F.abs("x") <= NEAR_THE_MONEY, scaled_moneyness("x"))
    atm = atm_vol(
        pairs,
        is_fitted=(F.count(near_atm_x) >= 3) & (F.max(near_atm_x) > F.min(near_atm_x)),
    )
    with ScratchSpace(pairs.sparkSession) as scratch:
        curves = scratch.table(atm.where("is_fitted").select(*CURVE_KEY, "iv_atm"))
        points = smile_points(pairs).join(curves, list(CURVE_KEY))
        weight = f"greatest(weight, {MIN_WEIGHT}) AS weight"
        points = scratch.table(
            points.selectExpr(
                *CURVE_KEY, "x_scaled AS x", "ivol_mid - iv_atm AS y", weight
            )
        )
        initial_fits = scratch.table(
            _initial_lines(
                split_into_parts(points, CURVE_KEY, part_size, scratch), delta
            )
        )
        return refine_until_converged(
            initial_fits,
            CURVE_KEY,
            lambda df: _evaluate_lines(points, df, delta),
            scratch,
        )
