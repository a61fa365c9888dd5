"""Aggregate pairs into one header per curve: at-the-money (ATM) volatility and smile slope."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volmill.functions import ColumnOrName, to_column
from volmill.functions.numeric import square
from volmill.functions.regression import (
    merge_moments,
    aggregate_moments,
    regression_slope,
)
from volmill.schemas import ATM, ATM_PANEL, CURVE_HEADERS, CURVE_KEY

# Smile model parameters: maximum absolute log-moneyness, regressor scale and squared-spread floor.
NEAR_THE_MONEY = 0.3
MONEYNESS_SCALE = 10.0
SPREAD_FLOOR = 1e-6
TIGHT_SPREAD = 0.05
STRIKE_GRID_PCT = (80, 85, 90, 95, 100, 105, 110, 115, 120)

# Maps a column name to (per-pair SQL, aggregate SQL). The aggregate must work on both pairs and partial results.
AggregateTerms = dict[str, tuple[str, str]]


def scaled_moneyness(x: ColumnOrName, tau: ColumnOrName = "tau") -> Column:
    """Normalize log-moneyness by the square root of time to expiry, so slopes are comparable across expiries."""
    return MONEYNESS_SCALE / F.sqrt(tau) * to_column(x)


def _bracket_terms() -> AggregateTerms:
    """Build terms for the nearest pair on each side of spot and any pair at spot. Each pair uses its own spot."""
    terms = {"iv_exact": ("IF(k = s, ivol_mid, NULL)", "min(iv_exact)")}
    for side, agg_func, condition in (
        ("below", "max", "k <= s"),
        ("above", "min", "k >= s"),
    ):
        terms[f"k_{side}"] = f"IF({condition}, k, NULL)", f"{agg_func}(k_{side})"
        for name, source_col in (("iv", "ivol_mid"), ("s", "s"), ("tau", "tau")):
            terms[f"{name}_{side}"] = (
                source_col,
                f"{agg_func}_by({name}_{side}, k_{side})",
            )
    return terms


def _with_terms(pairs: DataFrame, terms: AggregateTerms) -> DataFrame:
    return pairs.selectExpr(
        "*", *(f"{row_sql} AS {name}" for name, (row_sql, _) in terms.items())
    )


def _aggregate_exprs(terms: AggregateTerms) -> list[Column]:
    return [F.expr(f"{agg_sql} AS {name}") for name, (_, agg_sql) in terms.items()]


def _with_atm(brackets: DataFrame) -> DataFrame:
    with_spot = brackets.withColumns(
        {
            "s": F.coalesce("s_below", "s_above"),
            "tau": F.coalesce("tau_below", "tau_above"),
        }
    )
    interpolated_iv = F.expr(
        "iv_below + try_divide((iv_above - iv_below) * (s - k_below), k_above - k_below)"
    )
    return with_spot.withColumns(
        {
            "iv_between": interpolated_iv,
            "iv_atm": F.coalesce("iv_exact", interpolated_iv, "iv_below", "iv_above"),
        }
    )


def strike_brackets(pairs: DataFrame, **extra: Column) -> DataFrame:
    """Return the strike, volatility, spot and time to expiry of each curve's nearest pairs below and above spot."""
    terms = _bracket_terms()
    extra_aggs = [expr.alias(name) for name, expr in extra.items()]
    return (
        _with_terms(pairs, terms)
        .groupBy(*CURVE_KEY)
        .agg(*_aggregate_exprs(terms), *extra_aggs)
    )


def atm_vol(pairs: DataFrame, **extra: Column) -> DataFrame:
    """Compute ATM volatility per curve from an exact strike, falling back to interpolation, then flat extrapolation.

    Any ``extra`` aggregates of the curve's pairs are computed in the same pass.
    """
    return _with_atm(strike_brackets(pairs, **extra)).select(*ATM.names, *extra)


def atm_bracketed(pairs: DataFrame) -> DataFrame:
    """Compute ATM volatility without extrapolation, keeping only curves with a strike on each side of spot."""
    bracketed = _with_atm(strike_brackets(pairs).where("k_above >= k_below"))
    return bracketed.select(
        *CURVE_KEY, "s", "tau", F.coalesce("iv_between", "iv_below").alias("iv_atm")
    )


def quote_weight() -> Column:
    """Return a pair's weight in the smile fit: its inverse squared spread, or 1 if the spread is null."""
    return F.coalesce(1 / (square("half_spread_norm") + SPREAD_FLOOR), F.lit(1.0))


def smile_points(pairs: DataFrame, max_abs_x: float = NEAR_THE_MONEY) -> DataFrame:
    """Filter to near-the-money pairs and add the smile fit's regressor ``x_scaled`` and ``weight``."""
    near_the_money = pairs.where(F.abs("x") <= max_abs_x)
    return near_the_money.withColumns(
        {"x_scaled": scaled_moneyness("x"), "weight": quote_weight()}
    )


def relative_to_atm(points: DataFrame, atm: DataFrame) -> DataFrame:
    """Return smile points with ``y``, their volatility minus the curve's ATM volatility."""
    joined = points.join(atm.select(*CURVE_KEY, "iv_atm"), list(CURVE_KEY))
    return joined.selectExpr(
        *CURVE_KEY, "k", "ivol_mid", "x_scaled", "ivol_mid - iv_atm AS y", "weight"
    )


def _fit_smiles(pairs: DataFrame, max_abs_x: float, terms: AggregateTerms) -> DataFrame:
    """Fit weighted least squares with an intercept per curve, aggregating ``terms`` in the same pass over the pairs.

    Points are first grouped by curve and input partition, which bounds the group size however large the curve is.
    Each group is reduced to its centred moments, which are then merged per curve.

    The intercept absorbs any constant, so the ATM volatility need not be subtracted first.
    """
    point = F.struct(
        quote_weight().alias("w"),
        scaled_moneyness("x").alias("x"),
        F.col("ivol_mid").alias("y"),
    )
    fit_cols = {
        "point": F.when(F.abs("x") <= max_abs_x, point),
        "part": F.spark_partition_id(),
    }
    by_partition = (
        _with_terms(pairs, terms).withColumns(fit_cols).groupBy(*CURVE_KEY, "part")
    )
    by_curve = by_partition.agg(
        aggregate_moments("point").alias("moments"), *_aggregate_exprs(terms)
    ).groupBy(*CURVE_KEY)
    return by_curve.agg(
        merge_moments("moments").alias("all"), *_aggregate_exprs(terms)
    ).withColumn("slope", regression_slope("all"))


def smile_slope(pairs: DataFrame, max_abs_x: float = NEAR_THE_MONEY) -> DataFrame:
    """Compute the smile slope for each curve with near-the-money pairs; null if they all have the same ``x``."""
    return _fit_smiles(pairs.where(F.abs("x") <= max_abs_x), max_abs_x, {}).select(
        *CURVE_KEY, "slope"
    )


def curve_headers(atm: DataFrame, slopes: DataFrame) -> DataFrame:
    """Join the ATM and slope tables into curve headers. Curves with no near-the-money pair have a null slope."""
    return atm.join(slopes, list(CURVE_KEY), "left").select(*CURVE_HEADERS.names)


def headers_from_pairs(
    pairs: DataFrame, max_abs_x: float = NEAR_THE_MONEY
) -> DataFrame:
    """Compute curve headers directly from pairs, for callers that do not store the ATM and slope tables."""
    return _with_atm(_fit_smiles(pairs, max_abs_x, _bracket_terms())).select(
        *CURVE_HEADERS.names
    )


def atm_panel(pairs: DataFrame, max_spread: float = TIGHT_SPREAD) -> DataFrame:
    """Compute curve headers with ``is_tight``, true if the curve's exact median spread is at most ``max_spread``.

    Counting the spreads on each side of the threshold avoids a sort and runs in the same aggregation as the
    header. If the counts are equal, the median is the mean of the nearest spread on each side.
    """
    is_within = f"half_spread_norm <= double('{max_spread}')"
    spread_terms = {
        "lead": (f"2 * int({is_within}) - 1", "sum(lead)"),
        "widest_within": (
            f"IF({is_within}, half_spread_norm, NULL)",
            "max(widest_within)",
        ),
        "narrowest_beyond": (
            f"IF({is_within}, NULL, half_spread_norm)",
            "min(narrowest_beyond)",
        ),
    }
    is_tight = F.expr("lead > 0") | (
        F.expr("lead = 0")
        & (F.expr("(widest_within + narrowest_beyond) / 2") <= max_spread)
    )
    curves = _with_atm(
        _fit_smiles(pairs, NEAR_THE_MONEY, _bracket_terms() | spread_terms)
    )
    return curves.withColumn("is_tight", is_tight.eqNullSafe(True)).select(
        *ATM_PANEL.names
    )


def header_iv(x: ColumnOrName) -> Column:
    """Evaluate a curve header's fitted implied volatility at log-moneyness ``x``."""
    return F.col("iv_atm") + F.col("slope") * scaled_moneyness(x)


def reconstruct_smile(
    headers: DataFrame, strikes_pct: Sequence[int] = STRIKE_GRID_PCT
) -> DataFrame:
    """Evaluate every header at strikes given as a percentage of its spot."""
    pct = F.col("strike_pct")
    return headers.withColumn("strike_pct", F.explode(F.lit(list(strikes_pct)))).select(
        *CURVE_KEY,
        pct,
        (F.col("s") * pct / 100).alias("k"),
        header_iv(F.log(pct / 100)).alias("iv"),
    )
