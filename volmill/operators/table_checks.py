"""Data quality checks that count key constraint and quality gate violations."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from volmill.functions.numeric import clamp
from volmill.operators.dedup import union_by_name
from volmill.operators.order_statistics import running_totals
from volmill.operators.pairs import (
    DEFAULT_THRESHOLDS,
    PairThresholds,
    pair_measures,
    pivot_sides_by_strike,
    usable_quotes,
)
from volmill.schemas import CURVE_KEY, STRIKE_KEY
from volmill.sources.scratch import materialize

# Quality gates that depend jointly on both legs, mapped to the put column that each one uses.
JOINT_GATES = {"ivol_mid": "iv", "moneyness": "s", "dte": "dte"}


def _aggregate_by_rule(passes: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Aggregate row counts ``n`` and per-rule pass counts into one row per rule."""
    totals = passes.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in ("n", *rules))
    )
    by_rule = totals.unpivot("n", list(rules), "rule", "n_passing")
    return by_rule.selectExpr("rule", "n AS n_rows", "n - n_passing AS n_breaches")


def count_table_violations(
    rows: DataFrame, key: Sequence[str], gates: PairThresholds | None = None
) -> DataFrame:
    """Count rows and violations per rule: duplicate rows for the 'key' rule, and failing rows for each quality gate."""
    checks = gates.checks() if gates else {}
    pass_counts = [F.count_if(check).alias(name) for name, check in checks.items()]
    counts_by_key = rows.groupBy(*key).agg(
        F.count("*").alias("n"), F.lit(1).alias("key"), *pass_counts
    )
    return _aggregate_by_rule(counts_by_key, ["key", *checks])


class WriteAudit:
    """Collects row, null key and quality gate violation counts during a single write."""

    def __init__(self, gates: PairThresholds | None = None):
        self._checks = gates.checks() if gates else {}
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach an observation to ``rows``. Its metrics are collected by the first action on the result."""
        rules = {
            "null_key": F.expr(
                " AND ".join(f"{name} IS NOT NULL" for name in CURVE_KEY)
            )
        } | self._checks
        violation_counts = (
            F.count_if(~check).alias(rule) for rule, check in rules.items()
        )
        return rows.observe(
            self._observation, F.count("*").alias("n_rows"), *violation_counts
        )

    def findings(self) -> list[tuple[str, int, int]]:
        """Return (rule, row count, violation count) for each rule, once the observed action has completed."""
        counts = self._observation.get
        return [
            (rule, counts["n_rows"], n_violations)
            for rule, n_violations in counts.items()
            if rule != "n_rows"
        ]


def _bisect_min_double(
    predicate: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Find, per row, the smallest finite double that satisfies a monotonic predicate, or infinity if none does."""

    def to_doubles(ordinals: np.ndarray) -> np.ndarray:
        return np.copysign(np.abs(ordinals).view(np.float64), ordinals)

    high = np.full(size, np.inf).view(np.int64)
    low = 1 - high
    with np.errstate(all="ignore"):
        for _ in range(64):
            mid = (low & high) + ((low ^ high) >> 1)
            satisfied = predicate(to_doubles(mid))
            low, high = np.where(satisfied, low, np.minimum(mid + 1, high)), np.where(
                satisfied, mid, high
            )
    return to_doubles(high)


def _valid_put_ranges(gates: PairThresholds) -> Column:
    """Compute, per call and joint gate, the range ``[from, to)`` of put values for which the pair passes.

    Solving a gate algebraically for the put value would misclassify pairs at a threshold because of rounding. Each
    metric is monotonic in that value, so a binary search over the doubles finds the exact bounds.
    """
    (iv_low, iv_high), (dte_low, dte_high), max_moneyness = (
        gates.ivol_mid,
        gates.dte,
        gates.max_abs_moneyness,
    )

    @F.pandas_udf(
        ", ".join(
            f"{gate}_{bound} double" for gate in JOINT_GATES for bound in ("from", "to")
        )
    )
    def compute_ranges(calls: pd.DataFrame) -> pd.DataFrame:
        k, iv, delta, s, dte = calls.to_numpy(dtype=float, na_value=np.nan).T.copy()
        predicates = {
            "ivol_mid_from": lambda put: iv * (1 - delta) + put * delta >= iv_low,
            "ivol_mid_to": lambda put: iv * (1 - delta) + put * delta > iv_high,
            "moneyness_from": lambda put: (s + put > 0)
            & (np.log(k / ((s + put) / 2)) < max_moneyness),
            "moneyness_to": lambda put: (s + put > 0)
            & (np.log(k / ((s + put) / 2)) <= -max_moneyness),
            "dte_from": lambda put: (dte + put) / 2 >= dte_low,
            "dte_to": lambda put: (dte + put) / 2 > dte_high,
        }
        return pd.DataFrame(
            {
                name: _bisect_min_double(predicate, len(calls))
                for name, predicate in predicates.items()
            }
        )

    return compute_ranges(
        F.struct("k", "iv", clamp("delta", 0.0, 1.0).alias("delta"), "s", "dte")
    )


def _joint_passes(versions: DataFrame, gates: PairThresholds) -> DataFrame:
    """Count the call-put combinations that pass each joint gate, weighting each distinct leg by its ``copies``.

    The number of valid puts for a call is the count below its upper bound minus the count below its lower bound,
    so a single running count of puts serves all calls at a strike.
    """
    put_args = ", ".join(f"'{gate}', {column}" for gate, column in JOINT_GATES.items())
    bound_args = ", ".join(
        f"'{gate}', r.{gate}_from, -copies, '{gate}', r.{gate}_to, copies"
        for gate in JOINT_GATES
    )
    put_values = versions.where("side = 'p'").selectExpr(
        *STRIKE_KEY,
        f"stack({len(JOINT_GATES)}, {put_args}) AS (gate, value)",
        "0L AS calls",
        "copies AS puts",
    )
    call_bounds = (
        versions.where("side = 'c'")
        .withColumn("r", _valid_put_ranges(gates))
        .selectExpr(
            *STRIKE_KEY,
            f"stack({2 * len(JOINT_GATES)}, {bound_args}) AS (gate, value, calls)",
            "0L AS puts",
        )
    )
    totals = running_totals(
        put_values.unionByName(call_bounds),
        [*STRIKE_KEY, "gate"],
        "value",
        "calls",
        "puts",
    )
    return totals.selectExpr(
        *(
            f"IF(gate = '{gate}', calls * puts_below, 0) AS {gate}"
            for gate in JOINT_GATES
        )
    )


def count_candidate_pair_violations(
    quotes: DataFrame, gates: PairThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the violations that joining calls to puts would produce without deduplication or quality gates.

    The pairs are counted without running the join, because their number is quadratic in a strike's duplicates. If the
    duplicates on each side are identical, all pairs at that strike have the same outcome as the first.
    """
    legs = usable_quotes(quotes)
    checks = gates.checks()
    strikes = materialize(
        pair_measures(pivot_sides_by_strike(legs))
        .select(
            *STRIKE_KEY,
            F.expr("n_c * n_p AS n"),
            *(c.cast("bigint").alias(g) for g, c in checks.items()),
        )
        .where("n > 0")
    )
    duplicated = materialize(strikes.where("n > 1"))
    # Semi-joining on the curve key first preserves the legs' partitioning, so only curves with duplicates can reshuffle.
    versions = materialize(
        legs.join(
            materialize(duplicated.select(*CURVE_KEY).distinct()),
            list(CURVE_KEY),
            "left_semi",
        )
        .join(duplicated, list(STRIKE_KEY), "left_semi")
        .groupBy(
            *STRIKE_KEY,
            "side",
            "iv",
            "delta",
            "s",
            "dte",
            F.expr("vega > 0 AS has_vega"),
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("n_versions", F.count("*").over(Window.partitionBy(*STRIKE_KEY)))
        .where("n_versions > 2")
    )
    conflict_free = union_by_name(
        [
            strikes.where("n = 1"),
            duplicated.join(versions, list(STRIKE_KEY), "left_anti"),
        ]
    )
    with_vega = versions.where("has_vega").groupBy(*STRIKE_KEY)
    partial_counts = [
        strikes.selectExpr("n", "1 AS key"),
        conflict_free.selectExpr(*(f"n * {gate} AS {gate}" for gate in checks)),
        with_vega.agg(
            F.expr(
                "sum(IF(side = 'c', copies, 0)) * sum(IF(side = 'p', copies, 0)) AS vega"
            )
        ),
        _joint_passes(versions, gates),
    ]
    return _aggregate_by_rule(union_by_name(partial_counts), ["key", *checks])
