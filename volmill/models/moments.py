"""Compute the means and covariances of a small set of columns in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Row count, column means and population covariance matrix. Means and covariances are NaN for empty input."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


def moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Compute the moments of the given columns, which must not contain nulls."""
    upper_indices = np.triu_indices(len(cols))
    n, mean, upper_covariances = df.agg(
        F.count("*"),
        F.array([F.avg(name) for name in cols]),
        F.array(
            [F.covar_pop(cols[i], cols[j]) for i, j in zip(*upper_indices, strict=True)]
        ),
    ).first()
    covariance = np.empty((len(cols), len(cols)))
    covariance[upper_indices] = covariance.T[upper_indices] = np.array(
        upper_covariances, dtype=float
    )
    return Moments(n, np.array(mean, dtype=float), covariance)
