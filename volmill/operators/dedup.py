"""Deduplicate rows, keeping the first one ingested, and union batches."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volmill.operators.gathering import gather_curves, apply_per_curve
from volmill.schemas import QUOTE_KEY


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, breaking ties on the remaining columns. Null keys compare equal.

    Partial aggregation reduces each key's duplicates to one row per task before the shuffle. Any ``extra``
    aggregates per key are computed in the same pass.
    """
    value_cols = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    if not value_cols and not extra:
        return rows.distinct()
    extra_aggs = [expr.alias(name) for name, expr in extra.items()]
    deduped = rows.groupBy(*keys).agg(
        F.min(F.struct(*value_cols)).alias("first"), *extra_aggs
    )
    return deduped.select(
        *(name if name in keys else f"first.{name}" for name in rows.columns), *extra
    )


def anti_join_on_keys(
    rows: DataFrame, known: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``known``, using null-safe equality."""
    known = known.select([F.col(name).alias(f"known_{name}") for name in keys])
    return rows.join(
        known,
        [F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in keys],
        "left_anti",
    )


def first_unseen(
    rows: DataFrame, known: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key that is not in ``known``.

    Known keys are unioned in and sort first, so one shuffle handles both deduplication and exclusion.
    """
    combined = union_by_name(
        [
            rows.withColumn("is_new", F.lit(True)),
            known.select(*keys, F.lit(False).alias("is_new")),
        ]
    )
    return (
        first_per_key(gather_curves(combined), keys, ["is_new", *order_by])
        .where("is_new")
        .drop("is_new")
    )


def dedup_quotes(
    quotes: DataFrame,
    order_by: Sequence[str] = ("ingest_seq",),
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate quotes on the quote key plus ``extra_keys``, keeping the first row by ``order_by``.

    Quote key and ordering columns missing from ``quotes`` are ignored. With no quote key column, no rows are dropped.
    """
    keys = [name for name in QUOTE_KEY if name in quotes.columns]
    if not keys:
        return quotes
    order_cols = [name for name in order_by if name in quotes.columns]
    return apply_per_curve(
        quotes, lambda curves: first_per_key(curves, [*keys, *extra_keys], order_cols)
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    if not dfs:
        raise ValueError("There is nothing to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches, allowing schema drift, and number them in arrival order as ``batch_no``."""
    return union_by_name(
        [
            batch.withColumn("batch_no", F.lit(batch_no))
            for batch_no, batch in enumerate(batches, 1)
        ]
    )


def combine_symbols(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes across symbols. A shared quote is kept under the symbol it was first ingested for."""
    return dedup_quotes(quotes, ("ingest_seq", "batch_no"))
