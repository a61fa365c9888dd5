"""Repartition rows by curve once, so downstream per-strike and per-curve operations need no further shuffle."""

import math
import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.schemas import CURVE_KEY
from volmill.sources.scratch import ScratchSpace, materialize

# Target on-disk input size and row count per task, chosen to keep aggregation memory low.
TASK_BYTES = 8 * 2**20
TASK_ROWS = 500_000
# With default settings, Spark's per-file open cost limits a scan task to this many files.
FILES_PER_TASK = 32


def source_bytes(rows: DataFrame) -> int:
    """Estimate the on-disk source size from plan statistics without running a job. Unknown sizes are skipped."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < 2**63 - 1)


def _n_tasks(rows: DataFrame, n_rows: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS)
    )


def _count_rows_and_hot_curves(rows: DataFrame) -> tuple[int, list[int]]:
    """Return the row count to repartition and the key hashes of hot curves (at most one per ``TASK_ROWS`` rows)."""
    if rows.isStreaming or not set(CURVE_KEY) <= set(rows.columns):
        return 0, []
    size = source_bytes(rows)
    if (
        size <= TASK_BYTES
        or size <= TASK_BYTES * len(rows._jdf.inputFiles()) / FILES_PER_TASK
    ):
        return 0, []
    fits_in_task = F.col("count") <= TASK_ROWS
    aggs = F.sum(F.when(fits_in_task, F.col("count"))), F.collect_list(
        F.when(~fits_in_task, F.xxhash64(*CURVE_KEY))
    )
    n_rows, hot_keys = rows.groupBy(*CURVE_KEY).count().agg(*aggs).first()
    return n_rows or 0, hot_keys


def gather_curves(rows: DataFrame) -> DataFrame:
    """Repartition by curve key, choosing the number of partitions from the row count.

    Duplicate quotes are rare. A partial aggregate directly after the scan therefore holds the task's whole input in
    memory, barely reduces it, and then scatters a curve's rows, which compress well only when stored together.

    The input is returned unchanged if the scan tasks are already small, or if a count by key finds a hot curve that
    is too large for one task. In that case, partial aggregation can remove its duplicates before the shuffle.
    """
    n_rows, hot_keys = _count_rows_and_hot_curves(rows)
    return (
        rows
        if hot_keys or not n_rows
        else rows.repartition(_n_tasks(rows, n_rows), *CURVE_KEY)
    )


def apply_per_curve(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by curve and apply ``transform``, which must process each curve independently.

    Hot curves are processed separately without repartitioning, so the other curves still get small tasks.
    """
    n_rows, hot_keys = _count_rows_and_hot_curves(rows)
    if not n_rows:
        return transform(rows)
    is_hot = F.xxhash64(*CURVE_KEY).isin(hot_keys)
    result = transform(
        (rows.where(~is_hot) if hot_keys else rows).repartition(
            _n_tasks(rows, n_rows), *CURVE_KEY
        )
    )
    return result.unionByName(transform(rows.where(is_hot))) if hot_keys else result


def _n_curve_partitions(rows: DataFrame) -> int:
    """Return the partition count if ``rows`` is partitioned by curve key, otherwise 0."""
    partitioning = rows._jdf.queryExecution().sparkPlan().outputPartitioning()
    return (
        partitioning.numPartitions()
        if tuple(re.findall(r"(\w+)#", partitioning.toString())) == CURVE_KEY
        else 0
    )


def materialize_by_curve(
    rows: DataFrame, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Apply the row-wise ``prepare`` and materialize the result, keeping per-curve aggregate and join tasks small.

    Input partitioned by curve gets one bucket per partition. Other input is stored first, then repartitioned if needed.
    """
    if n_buckets := _n_curve_partitions(rows):
        return ScratchSpace(rows.sparkSession).buckets(
            prepare(rows), CURVE_KEY, n_buckets
        )
    materialized = materialize(prepare(rows))
    repartitioned = gather_curves(materialized)
    return (
        materialize_by_curve(repartitioned)
        if _n_curve_partitions(repartitioned)
        else materialized
    )


def gather_by_symbol(rows: DataFrame, n_rows: int) -> DataFrame:
    """Range-partition about ``n_rows`` rows by symbol, keeping each of a symbol's curves in one partition.

    A small symbol spans one or two partitions and a large one many, so both can be written without another shuffle.
    """
    return rows.repartitionByRange(
        _n_tasks(rows, n_rows), "symbol", "c_date", "stocks_id", "expiration_date"
    )


def part_sizes(rows: DataFrame, column: str) -> dict[object, tuple[int, bool]]:
    """Map each value of the low-cardinality ``column`` to its row count and whether it contains a hot curve."""
    stats = (
        rows.groupBy(column, *CURVE_KEY)
        .count()
        .groupBy(column)
        .agg(F.sum("count"), F.max("count"))
    )
    return {
        value: (n_rows, max_curve_rows > TASK_ROWS)
        for value, n_rows, max_curve_rows in stats.collect()
    }


def gather_by_date(rows: DataFrame, size: int) -> DataFrame:
    """Range-partition input of about ``size`` bytes on disk by date, keeping each curve in one partition.

    Each partition covers few dates, so results can be written partitioned by date without another shuffle.
    """
    range_cols = "c_date", "stocks_id", "expiration_date"
    if size <= TASK_BYTES:
        return rows.repartitionByRange(*range_cols)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(
        max(parallelism, math.ceil(size / TASK_BYTES)), *range_cols
    )


def is_crowded(rows: DataFrame) -> bool:
    """Return whether the input exceeds ``TASK_BYTES`` and has a hot curve with more than ``TASK_ROWS`` rows."""
    if source_bytes(rows) <= TASK_BYTES:
        return False
    return (
        not rows.groupBy(*CURVE_KEY).count().where(F.col("count") > TASK_ROWS).isEmpty()
    )
