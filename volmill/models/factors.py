"""Principal components of the daily changes in the volatility term structure."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.models.moments import moments
from volmill.operators.screens import MAX_STALE_DAYS, underlying_date_window
from volmill.operators.term_structure import TENORS, constant_maturity_wide
from volmill.schemas import DOUBLE, INT, LONG, columns
from volmill.sources.values import create_local_dataframe

FACTOR_SCHEMA = columns(
    component=INT, tenor_days=INT, loading=DOUBLE, explained_share=DOUBLE, n_obs=LONG
)


def log_vol_changes(atm: DataFrame, tenors: Sequence[int] = TENORS) -> DataFrame:
    """Compute the change in log volatility at each tenor between an underlying's consecutive quote dates."""
    levels = {f"change_{tenor}": F.log(f"iv_{tenor}") for tenor in tenors}
    changes = [
        (level - F.lag(level).over(underlying_date_window())).alias(name)
        for name, level in levels.items()
    ]
    days_apart = F.datediff(
        "c_date", F.lag("c_date").over(underlying_date_window())
    ).alias("days_apart")
    daily_changes = constant_maturity_wide(atm, tenors).select(*changes, days_apart)
    return daily_changes.where(F.col("days_apart") <= MAX_STALE_DAYS).drop("days_apart")


def term_structure_factors(atm: DataFrame, tenors: Sequence[int] = TENORS) -> DataFrame:
    """Compute PCA loadings pooled over all underlyings. The result is empty if the changes have zero variance.

    Components are numbered by descending variance and signed so that their largest-magnitude loading is positive.
    """
    changes = log_vol_changes(atm, tenors)
    stats = moments(changes, changes.columns)
    rows = []
    if np.trace(stats.covariance) > 0:
        eigenvalues, eigenvectors = np.linalg.eigh(stats.covariance)
        variance_ratios = np.maximum(eigenvalues, 0) / eigenvalues.sum()
        for component, (ratio, vector) in enumerate(
            zip(variance_ratios[::-1], eigenvectors.T[::-1], strict=True), 1
        ):
            loadings = vector * np.sign(vector[np.abs(vector).argmax()])
            rows += [
                (component, t, loading, ratio, stats.n)
                for t, loading in zip(tenors, loadings, strict=True)
            ]
    return create_local_dataframe(atm.sparkSession, rows, FACTOR_SCHEMA)
