"""Running totals within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volmill.sources.scratch import ScratchSpace


def with_offset(
    df: DataFrame, key: str, order_by: Sequence[str], size: str, scratch: ScratchSpace
) -> DataFrame:
    """Add ``offset``: the exclusive prefix sum of ``size`` within each non-null ``key``, ordered by ``order_by``.

    Rows are range-partitioned, so a hot key spans many partitions. Each partition is summed independently, and a
    table with one row per key and partition supplies its starting offset. ``order_by`` must be unique within a key.
    """
    group_cols = [key, "range"]
    partitioned = scratch.table(
        df.repartitionByRange(key, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    preceding_total = F.sum("total").over(
        Window.partitionBy(key).orderBy("range")
    ) - F.col("total")
    range_starts = (
        partitioned.groupBy(group_cols)
        .agg(F.sum(size).alias("total"))
        .select(*group_cols, preceding_total.alias("range_start"))
    )
    running_window = (
        Window.partitionBy(group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.col("range_start") + F.sum(size).over(running_window) - F.col(size)
    return partitioned.join(range_starts, group_cols).select(
        *df.columns, offset.alias("offset")
    )
