"""HAR model (Corsi, 2009): forecast next-day volatility from trailing daily, weekly and monthly volatility."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volmill.models.moments import moments
from volmill.schemas import DOUBLE, LONG, TEXT, columns
from volmill.sources.values import create_local_dataframe

FEATURES = ("vol_1", "vol_5", "vol_21")
# Features are collinear if the smallest covariance eigenvalue is at most this fraction of their mean squared norm.
COLLINEARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class HarModel:
    """Fitted HAR model. ``coefficients`` is the intercept and one weight per feature, or None without a unique fit."""

    coefficients: tuple[float, ...] | None
    n_examples: int

    def forecast(self, examples: DataFrame) -> DataFrame:
        """Return the forecast and the actual value for each example."""
        prediction = F.lit(None).cast("double")
        if self.coefficients:
            intercept, *weights = self.coefficients
            terms = (
                weight * F.col(name)
                for weight, name in zip(weights, FEATURES, strict=True)
            )
            prediction = sum(terms, F.lit(intercept))
        return examples.select(
            "symbol", "target_date", "actual", prediction.alias("forecast")
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame with one row per term, for storage."""
        terms = ("intercept", *FEATURES)
        values = self.coefficients or [None] * len(terms)
        rows = [
            (term, value, self.n_examples)
            for term, value in zip(terms, values, strict=True)
        ]
        return create_local_dataframe(
            spark, rows, columns(term=TEXT, coefficient=DOUBLE, n_examples=LONG)
        )


def har_examples(rolling_vol: DataFrame) -> DataFrame:
    """Build an example for each day with a month of history, using the symbol's next-day volatility as the target."""
    window = Window.partitionBy("symbol").orderBy("trade_date")
    return rolling_vol.select(
        "symbol",
        *FEATURES,
        F.lead("trade_date").over(window).alias("target_date"),
        F.lead("vol_1").over(window).alias("actual"),
    ).where("vol_21 IS NOT NULL AND target_date IS NOT NULL")


def fit_har(examples: DataFrame) -> HarModel:
    """Fit by ordinary least squares with an intercept, pooled over all symbols."""
    stats = moments(examples, [*FEATURES, "actual"])
    if stats.n <= len(FEATURES):
        return HarModel(None, stats.n)
    cov_xx = stats.covariance[:-1, :-1]
    cov_xy = stats.covariance[:-1, -1]
    mean_x = stats.mean[:-1]
    if np.linalg.eigvalsh(cov_xx)[0] <= COLLINEARITY_TOLERANCE * (
        np.trace(cov_xx) + mean_x @ mean_x
    ):
        return HarModel(None, stats.n)
    weights = np.linalg.solve(cov_xx, cov_xy)
    return HarModel(
        (float(stats.mean[-1] - weights @ mean_x), *weights.tolist()), stats.n
    )
