"""Build call/put pairs from raw option quotes and apply data quality checks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volmill.functions.numeric import clamp, finite_or_null
from volmill.operators.gathering import gather_curves, is_crowded, apply_per_curve
from volmill.schemas import LEG_KEY, LEGS, PAIRS, STRIKE_KEY

DAYS_PER_YEAR = 365.0
SIDES = ("c", "p")
LEG_VALUES = ("iv", "delta", "vega", "bid", "ask", "s", "dte")


@dataclass(frozen=True)
class PairThresholds:
    """Data quality thresholds for call/put pairs."""

    ivol_mid: tuple[float, float] = (0.01, 5.0)
    max_abs_moneyness: float = 1.0
    dte: tuple[float, float] = (1, 730)

    def checks(self) -> dict[str, Column]:
        """Return the pass condition of each quality check, in evaluation order. Null values fail."""
        conditions = {
            "vega": (F.col("vega_c") > 0) & (F.col("vega_p") > 0),
            "ivol_mid": F.col("ivol_mid").between(*self.ivol_mid),
            "moneyness": (F.col("k") > 0)
            & (F.col("s") > 0)
            & (F.abs("x") < self.max_abs_moneyness),
            "dte": F.col("dte").between(*self.dte),
        }
        return {name: check.eqNullSafe(True) for name, check in conditions.items()}

    def first_failure(self) -> Column:
        """Return the name of the first check that a pair fails, or null if all pass."""
        return F.coalesce(
            *(F.when(~check, name) for name, check in self.checks().items())
        )


DEFAULT_THRESHOLDS = PairThresholds()


def _leg_columns() -> dict[str, Column]:
    side = F.col("call_put")
    return {
        "stocks_id": F.col("stocks_id"),
        "c_date": F.col("c_date").try_cast("date"),
        "expiration_date": F.col("expiration_date").try_cast("date"),
        "k": finite_or_null("price_strike"),
        "side": F.when(side.isin("C", "c"), "c").when(side.isin("P", "p"), "p"),
        "ingest_seq": F.col("ingest_seq"),
        **{
            name: finite_or_null(name) for name in ("iv", "delta", "vega", "bid", "ask")
        },
        "s": finite_or_null("underlying_price"),
        "dte": F.col("dte").cast("double"),
    }


# Rejection reasons and their required columns. A quote gets the first reason for which a column is null.
DEFECTS = {
    "incomplete": ("iv", "vega", "dte"),
    "null_key": STRIKE_KEY,
    "bad_side": ("side",),
}
IS_USABLE = " AND ".join(
    f"{name} IS NOT NULL" for names in DEFECTS.values() for name in names
)


def normalize_quotes(quotes: DataFrame, **extra: Column) -> DataFrame:
    """Normalize quotes to strike ``k``, spot ``s`` and ``side`` ('c', 'p' or null). NaN and infinities become null."""
    return quotes.select(
        [column.alias(name) for name, column in (_leg_columns() | extra).items()]
    )


def usable_quotes(quotes: DataFrame, **extra: Column) -> DataFrame:
    """Return valid normalized quotes with any ``extra`` columns, partitioned by curve. Duplicates are retained."""
    return gather_curves(normalize_quotes(quotes, **extra)).where(IS_USABLE)


def _first_values() -> list[Column]:
    return [
        F.min("ingest_seq").alias("ingest_seq"),
        *(F.min_by(name, "ingest_seq").alias(name) for name in LEG_VALUES),
    ]


def _first_usable(normalized: DataFrame) -> DataFrame:
    return (
        normalized.where(IS_USABLE)
        .groupBy(*LEG_KEY)
        .agg(*_first_values())
        .select(*LEGS.names)
    )


def first_legs(
    quotes: DataFrame, then: Callable[[DataFrame], DataFrame] = lambda legs: legs
) -> DataFrame:
    """Deduplicate to the first valid quote per curve, strike and side.

    ``then`` transforms the legs while they are still partitioned by curve.
    """
    return apply_per_curve(
        normalize_quotes(quotes), lambda curves: then(_first_usable(curves))
    )


def unseen_legs(
    quotes: DataFrame,
    existing_legs: DataFrame,
    repartition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``first_legs`` that are not in ``existing_legs``.

    The existing keys are unioned with the quotes and repartitioned by curve, which avoids an anti-join.
    """
    existing_keys = existing_legs.select(*LEG_KEY, F.lit(True).alias("is_known"))
    valid_quotes = normalize_quotes(quotes).where(IS_USABLE)
    combined = (first_legs(quotes) if is_crowded(quotes) else valid_quotes).unionByName(
        existing_keys, allowMissingColumns=True
    )
    legs = (
        repartition(combined)
        .groupBy(*LEG_KEY)
        .agg(*_first_values(), F.count("is_known").alias("n_known"))
    )
    return legs.where("n_known = 0").select(*LEGS.names)


def pivot_sides_by_strike(legs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Pivot to one row per curve and strike, with the first call's values as ``*_c`` and the first put's as ``*_p``.

    A single aggregation both deduplicates and pivots, so the quotes are scanned and shuffled once and duplicates
    cause no join fan-out. ``n_c`` and ``n_p`` count each side's quotes before deduplication.
    """
    agg_exprs = []
    for side in SIDES:
        side_seq = f"IF(side = '{side}', ingest_seq, NULL)"
        agg_exprs += [
            f"count({side_seq}) AS n_{side}",
            f"min({side_seq}) AS ingest_seq_{side}",
        ]
        agg_exprs += [
            f"min_by({name}, {side_seq}) AS {name}_{side}"
            for name in (*LEG_VALUES, *carry)
        ]
    return legs.groupBy(*STRIKE_KEY).agg(*map(F.expr, agg_exprs))


def pair_measures(strikes: DataFrame) -> DataFrame:
    """Add spot, time to expiry, blended volatility, normalized half-spread and log-moneyness.

    The blend weights the put by the call's delta, which favours whichever leg is out of the money.
    """
    return strikes.withColumns(
        {
            "s": F.expr("(s_c + s_p) / 2"),
            "dte": F.expr("(dte_c + dte_p) / 2"),
            "delta_c01": clamp("delta_c", 0.0, 1.0),
            "width_lo": F.expr("least(ask_c - bid_c, ask_p - bid_p)"),
        }
    ).withColumns(
        {
            "tau": F.col("dte") / DAYS_PER_YEAR,
            "ivol_mid": F.expr("iv_c * (1 - delta_c01) + iv_p * delta_c01"),
            "half_spread_norm": F.expr(
                "IF(width_lo > 0, try_divide(width_lo, vega_c + vega_p), NULL)"
            ),
            "x": F.log(F.try_divide("k", "s")),
        }
    )


def pair_legs(
    legs: DataFrame,
    gates: PairThresholds = DEFAULT_THRESHOLDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the strikes that have both legs and pass the quality checks, with pair measures and per-leg values."""
    paired = pivot_sides_by_strike(legs, carry).where(
        "iv_c IS NOT NULL AND iv_p IS NOT NULL"
    )
    return pair_measures(paired).where(gates.first_failure().isNull())


def option_pairs(
    quotes: DataFrame, gates: PairThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the pairs table: one row per curve and strike whose first call and first put pass the quality checks."""
    return pair_legs(usable_quotes(quotes), gates).select(*PAIRS.names)


def quote_outcomes(
    quotes: DataFrame,
    gates: PairThresholds = DEFAULT_THRESHOLDS,
    unique_id: str = "ingest_seq",
) -> DataFrame:
    """Label every quote with its pairing ``outcome``, leaving the input columns unchanged.

    The outcome is a key of ``DEFECTS``, 'repeat', 'lone_leg', the first check that the pair failed, or 'paired'.
    Results are joined back on the ``unique_id`` column, which unlike the strike has no hot keys.
    """
    strikes = pivot_sides_by_strike(
        usable_quotes(quotes, id=F.col(unique_id)), carry=["id"]
    )
    unpaired_reason = F.when(F.isnull("id_c") | F.isnull("id_p"), "lone_leg")
    pairing_results = pair_measures(strikes).select(
        F.explode(F.array("id_c", "id_p")).alias(unique_id),
        F.coalesce(unpaired_reason, gates.first_failure(), F.lit("paired")).alias(
            "verdict"
        ),
    )
    leg_cols = _leg_columns()
    rejection_reasons = [
        F.when(leg_cols[name].isNull(), reason)
        for reason, names in DEFECTS.items()
        for name in names
    ]
    outcome = F.coalesce(*rejection_reasons, "verdict", F.lit("repeat"))
    return quotes.join(pairing_results, unique_id, "left").select(
        *quotes.columns, outcome.alias("outcome")
    )
