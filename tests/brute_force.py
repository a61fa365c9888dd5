"""Brute-force reference implementations of the numerical models."""

import math

import numpy as np


def black_scholes_price(vol, spot, strike, years, is_call, rate=0.04):
    """Return the Black-Scholes price of a European option."""
    d1 = (math.log(spot / strike) + (rate + vol**2 / 2) * years) / (
        vol * math.sqrt(years)
    )
    n1, n2 = (
        math.erfc(-d / math.sqrt(2)) / 2 for d in (d1, d1 - vol * math.sqrt(years))
    )
    discounted_strike = strike * math.exp(-rate * years)
    return (
        spot * n1
        - discounted_strike * n2
        + (0 if is_call else discounted_strike - spot)
    )


def huber_loss(intercept, slope, x, y, weight):
    """Return the weighted mean Huber loss of a linear fit, or one loss per fit for column-vector coefficients."""
    abs_residual = np.abs(y - intercept - slope * x)
    return (
        np.where(
            abs_residual <= 0.01, abs_residual**2 / 2, 0.01 * (abs_residual - 0.005)
        )
        @ weight
        / weight.sum()
    )


def min_huber_loss(x, y, weight):
    """Return the minimum Huber loss, using a coarse-to-fine grid search on the slope and bisection on the intercept."""
    slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(weight))
    if np.abs(y - intercept - slope * x).max() <= 0.01:
        return huber_loss(intercept, slope, x, y, weight)
    for radius in 50 / 20.0 ** np.arange(7):
        slopes = slope + np.linspace(-radius, radius, 41)[:, np.newaxis]
        intercepts = y - slopes * x
        low = intercepts.min(axis=1, keepdims=True)
        high = intercepts.max(axis=1, keepdims=True)
        for _ in range(36):
            mid = (low + high) / 2
            too_low = (np.clip(intercepts - mid, -0.01, 0.01) @ weight > 0)[
                :, np.newaxis
            ]
            low = np.where(too_low, mid, low)
            high = np.where(too_low, high, mid)
        losses = huber_loss(low, slopes, x, y, weight)
        slope = slopes[losses.argmin(), 0]
    return losses.min()


def garch_loglik(returns, alpha, beta):
    """Return the GARCH(1,1) log-likelihood of a return series and the one-step-ahead variance forecast."""
    long_run_variance = variance = np.mean(returns**2)
    loglik = 0.0
    for r in returns:
        loglik -= (math.log(variance) + r * r / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * r * r + beta * variance
        )
    return loglik, variance


def total_variance(m, theta, rho, eta):
    """Return the SSVI total variance at log-forward-moneyness ``m``."""
    phi = eta / np.sqrt(theta * (1 + theta))
    return theta / 2 * (1 + rho * phi * m + np.sqrt((phi * m + rho) ** 2 + 1 - rho**2))
