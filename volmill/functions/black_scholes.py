"""Black-Scholes implied volatility as a vectorized pandas UDF. Spark has no built-in normal CDF."""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from volmill.functions import ColumnOrName, to_column
from volmill.functions.numeric import square

RISK_FREE_RATE = 0.04
VOL_RANGE = (0.01, 5.0)
# Convergence tolerance for the pricing error, as a fraction of spot.
PRICE_TOLERANCE = 1e-10
MAX_ITERATIONS = 100

# Hart's rational approximation of the normal tail (Computer Approximations, 1968), highest power first.
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Compute the standard normal CDF to double precision."""
    abs_x = np.minimum(np.abs(x), 40.0)
    tail = (
        np.exp(-abs_x * abs_x / 2)
        * np.polyval(TAIL_NUMERATOR, abs_x)
        / np.polyval(TAIL_DENOMINATOR, abs_x)
    )
    return np.where(x > 0, 1 - tail, tail)


def normal_pdf_expr(x: ColumnOrName) -> Column:
    """Return the standard normal PDF as a column expression."""
    return F.exp(-square(x) / 2) / math.sqrt(2 * math.pi)


def normal_cdf_expr(x: Column) -> Column:
    """Return ``normal_cdf`` as a native column expression, avoiding a Python UDF."""
    abs_x = F.least(F.abs(x), F.lit(40.0))
    numerator, denominator = (
        reduce(lambda acc, coeff: acc * abs_x + coeff, coeffs)
        for coeffs in (TAIL_NUMERATOR, TAIL_DENOMINATOR)
    )
    return 0.5 + F.signum(x) * (
        0.5 - F.exp(-square(abs_x) / 2) * numerator / denominator
    )


def _price_and_vega(vol, sign, strike, years) -> tuple[np.ndarray, np.ndarray]:
    """Return European price and vega for unit spot and a discounted strike. ``sign`` is 1 for calls, -1 for puts."""
    total_vol = vol * np.sqrt(years)
    d1 = total_vol / 2 - np.log(strike) / total_vol
    price = sign * (
        normal_cdf(sign * d1) - strike * normal_cdf(sign * (d1 - total_vol))
    )
    return price, np.exp(-d1 * d1 / 2) * np.sqrt(years / (2 * np.pi))


def _solve_implied_vol(price: np.ndarray, option_params: np.ndarray) -> np.ndarray:
    """Solve for implied volatility with Newton's method, using bisection when a step would leave the bracket.

    Return NaN where no volatility in ``VOL_RANGE`` matches the price or the solver does not converge within
    ``MAX_ITERATIONS``, so every non-NaN result has converged.
    """
    min_price, max_price = (
        _price_and_vega(vol, *option_params)[0] for vol in VOL_RANGE
    )
    active_idx = np.flatnonzero(
        (price >= min_price - PRICE_TOLERANCE / 2)
        & (price <= max_price + PRICE_TOLERANCE / 2)
    )
    implied_vols = np.full(len(price), np.nan)
    implied_vols[active_idx] = 0.4
    low, high = (np.full(len(active_idx), bound) for bound in VOL_RANGE)
    for _ in range(MAX_ITERATIONS):
        vol = implied_vols[active_idx]
        model_price, vega = _price_and_vega(vol, *option_params[:, active_idx])
        error = model_price - price[active_idx]
        low = np.where(error < 0, vol, low)
        high = np.where(error < 0, high, vol)
        next_vol = vol - error / vega
        next_vol = np.where(
            (next_vol > low) & (next_vol < high), next_vol, (low + high) / 2
        )
        unconverged = np.abs(error) > PRICE_TOLERANCE
        active_idx, low, high = (
            active_idx[unconverged],
            low[unconverged],
            high[unconverged],
        )
        if not len(active_idx):
            break
        implied_vols[active_idx] = next_vol[unconverged]
    implied_vols[active_idx] = np.nan
    return implied_vols


def implied_vol(
    price: ColumnOrName,
    spot: ColumnOrName,
    strike: ColumnOrName,
    years: Column,
    is_call: Column,
    rate: float = RISK_FREE_RATE,
) -> Column:
    """Return the implied volatility of a European option without dividends, or null if not found in ``VOL_RANGE``."""

    @F.pandas_udf("double")
    def solve(
        prices: pd.Series, signs: pd.Series, strikes: pd.Series, maturities: pd.Series
    ) -> pd.Series:
        with np.errstate(all="ignore"):
            return pd.Series(
                _solve_implied_vol(
                    prices.to_numpy(float),
                    np.array([signs, strikes, maturities], dtype=float),
                )
            )

    normalized_strike = F.try_divide(to_column(strike) * F.exp(-rate * years), spot)
    return solve(
        F.try_divide(price, spot),
        F.when(is_call, 1.0).otherwise(-1.0),
        normalized_strike,
        years,
    )
