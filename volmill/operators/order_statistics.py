"""Running totals, medians, ranks and lag/lead for groups that may be too large to sort in one task.

Values are bucketed into narrow ranges. Each bucket is sorted independently, and the results are combined through a
summary table with one row per bucket, so a large group can be distributed over as many tasks as it has buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volmill.sources.scratch import materialize

# Range buckets per unit of ln(1 + |value|). The full range of doubles spans about three million buckets.
RANGES_PER_LOG_UNIT = 2048


def _value_range(value_col: str) -> Column:
    return F.rint(F.signum(value_col) * F.log1p(F.abs(value_col)) * RANGES_PER_LOG_UNIT)


def running_totals(
    df: DataFrame, keys: Sequence[str], value_col: str, *weight_cols: str
) -> DataFrame:
    """Return one row per group and distinct non-null ``value_col``, with three sums of each weight column ``w``.

    ``w`` is the sum at that value, ``w_below`` the sum over the group's smaller values and ``w_total`` the
    sum over the whole group.
    """
    weight_sums = [F.sum(name).alias(name) for name in weight_cols]
    value_totals = materialize(
        df.where(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(*weight_sums)
        .withColumn("range", _value_range(value_col))
    )

    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        value_totals.groupBy(*keys, "range")
        .agg(*weight_sums)
        .select(
            F.struct(*keys, "range").alias("cell"),
            *(
                (F.sum(name).over(cumulative_window) - F.col(name)).alias(
                    f"{name}_offset"
                )
                for name in weight_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in weight_cols
            ),
        )
    )

    bucket_window = (
        Window.partitionBy("cell")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = value_totals.withColumn("cell", F.struct(*keys, "range")).join(
        offsets, "cell"
    )
    return with_offsets.select(
        *keys,
        value_col,
        *weight_cols,
        *(
            (F.col(f"{w}_offset") + F.sum(w).over(bucket_window) - F.col(w)).alias(
                f"{w}_below"
            )
            for w in weight_cols
        ),
        *(f"{name}_total" for name in weight_cols),
    )


def exact_summary(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the count ``n``, ``mean`` and exact ``median`` of the non-null values in each group."""
    cumulative_counts = running_totals(
        df.withColumn("n", F.lit(1)), keys, value_col, "n"
    )
    lower_median = F.min(
        F.when(F.expr("2 * (n_below + n) >= n_total"), F.col(value_col))
    )
    upper_median = F.max(F.when(F.expr("2 * n_below <= n_total"), F.col(value_col)))
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        (F.sum(F.col(value_col) * F.col("n")) / F.sum("n")).alias("mean"),
        ((lower_median + upper_median) / 2).alias("median"),
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreaker: Column
) -> DataFrame:
    """Add a 1-based ``rank`` by ascending ``value_col`` within each group. Rows with a null key are dropped."""
    bucket_keys = [*keys, "range"]
    bucketed = materialize(df.withColumn("range", _value_range(value_col)))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("range")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(bucket_keys)
        .count()
        .select(*bucket_keys, preceding_count.alias("offset"))
    )
    rank = F.col("offset") + F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy(value_col, tiebreaker)
    )
    return bucketed.join(offsets, bucket_keys).select(
        *df.columns, rank.cast("int").alias("rank")
    )


def with_neighbours(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Add the ``fields`` of the previous and next row in each group as ``lower`` and ``higher`` structs.

    The first field is the sort key and must be unique within a group. Rows with a null key are dropped.
    """
    row_struct = F.struct(*fields)
    sort_col = fields[0]
    bucket_keys = [*keys, "range"]
    bucketed = materialize(df.withColumn("range", _value_range(sort_col)))
    group_window = Window.partitionBy(*keys).orderBy("range")
    bucket_window = Window.partitionBy(bucket_keys).orderBy(sort_col)
    bucket_bounds = bucketed.groupBy(bucket_keys).agg(
        F.min(row_struct).alias("first"), F.max(row_struct).alias("last")
    )
    adjacent_bounds = bucket_bounds.withColumns(
        {
            "left": F.lag("last").over(group_window),
            "right": F.lead("first").over(group_window),
        }
    )
    return bucketed.join(adjacent_bounds.drop("first", "last"), bucket_keys).select(
        *df.columns,
        F.coalesce(F.lag(row_struct).over(bucket_window), "left").alias("lower"),
        F.coalesce(F.lead(row_struct).over(bucket_window), "right").alias("higher"),
    )
