"""GARCH(1,1) per symbol, with the long-run variance fixed at the mean squared return (variance targeting)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volmill.functions.numeric import log_return, square

MIN_RETURNS = 30
MAX_PERSISTENCE = 0.999
GRID_STEP = 0.05
REFINEMENTS = 3


def _likelihoods(
    squared_returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one series' log-likelihood and next-day variance for each candidate (alpha, beta)."""
    long_run_var = squared_returns.mean()
    variances = np.empty((len(squared_returns) + 1, len(alpha)))
    variances[0] = long_run_var
    variances[1:] = long_run_var * (1 - alpha - beta) + np.outer(squared_returns, alpha)
    for day in range(len(squared_returns)):
        variances[day + 1] += beta * variances[day]
    in_sample_var = variances[:-1]
    return (
        -(np.log(in_sample_var) + squared_returns[:, np.newaxis] / in_sample_var).sum(
            axis=0
        )
        / 2,
        variances[-1],
    )


def fit_series(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Fit one series and return its alpha, beta, log-likelihood and next-day variance.

    The likelihood of a short series has several local maxima, so a coarse grid search covers the whole parameter
    space first. Successively finer grids then refine the best point.
    """
    step = GRID_STEP
    offsets = np.arange(20)
    best_alpha = 0.0
    best_beta = 0.0
    for _ in range(1 + REFINEMENTS):
        alpha, beta = np.meshgrid(
            best_alpha + step * offsets, best_beta + step * offsets
        )
        feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
        alpha, beta = alpha[feasible], beta[feasible]
        loglik, next_var = _likelihoods(returns * returns, alpha, beta)
        best_idx = loglik.argmax()
        step = step / 4
        offsets = np.arange(-5, 6)
        best_alpha = alpha[best_idx]
        best_beta = beta[best_idx]
    return best_alpha, best_beta, loglik[best_idx], next_var[best_idx]


def garch_fit(closes: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit each symbol with at least ``min_returns`` returns, not all zero. Collected series hold one value per day."""

    @F.pandas_udf("alpha double, beta double, loglik double, next_var double")
    def fit(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit_series, series), columns=["alpha", "beta", "loglik", "next_var"]
        )

    prev_close = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return (
        closes.withColumn("r", log_return("close", prev_close))
        .where("r IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_ret"),
            F.avg(square("r")).alias("long_run_var"),
            F.sort_array(F.collect_list(F.struct("trade_date", "r"))).alias("days"),
        )
        .where((F.col("n_ret") >= min_returns) & (F.col("long_run_var") > 0))
        .withColumn("model", fit("days.r"))
        .select("symbol", "n_ret", "long_run_var", "model.*")
    )
