"""Tables stored as plain ZSTD Parquet folders, readable by any engine and overwritten with Spark's native writer."""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volmill.session import batched_listing, temporary_setting
from volmill.sources import files
from volmill.sources.values import create_local_dataframe

COMPRESSION = "zstd"
PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": True}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
# Compact a daily partition once this many batches have appended to it.
MAX_WRITES_PER_DAY = 12

Day = date | None


def write_folders(
    rows: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    **options,
) -> None:
    """Write partitioned output, rebalanced so that small partitions get one file and large ones span several tasks."""
    rebalanced_df = rows.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *sort_by
    )
    # By default AQE coalesces a small result into a single task, but here the cost is per file rather than per byte.
    with temporary_setting(
        rows.sparkSession,
        MIN_PARTITION_SIZE_CONF,
        rows.sparkSession.conf.get(MIN_PARTITION_SIZE_CONF, "1k"),
    ):
        rebalanced_df.write.save(
            path,
            mode=mode,
            partitionBy=list(partition_by),
            **{"format": "parquet", **options},
        )


def overwrite_safely(
    rows: DataFrame, path: str, write: Callable[[DataFrame], None]
) -> None:
    """Overwrite ``path`` using ``write``, which clears it first, without losing data if the job fails.

    If ``path`` exists, the new rows are staged in a sibling folder before ``write`` runs. If the copy from staging
    fails, the staging folder is kept, so one complete version always exists.
    """
    spark = rows.sparkSession
    if not files.exists(spark, path):
        write(rows)
        return
    staging = files.ManagedFolder(spark, path.rpartition("/")[0], "_staged")
    try:
        rows.write.parquet(f"{staging.path}/rows")
    except Exception:
        staging.remove()
        raise
    write(spark.read.schema(rows.schema).parquet(f"{staging.path}/rows"))
    staging.remove()


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` and read it back. A failed job preserves the existing table."""
    path = f"{folder}/{name}"

    def write(df: DataFrame) -> None:
        writer = (df.orderBy(*order_by) if order_by else df).write
        writer.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", list(partition_by), COMPRESSION
        )

    overwrite_safely(rows, path, write)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table written by ``write_table``, or return an empty DataFrame if it does not exist."""
    path = f"{folder}/{name}"
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_local_dataframe(spark, [], schema)
    )


def append_new_rows(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` is not yet in the table at ``path``, and read back the full table."""
    reader = rows.sparkSession.read.schema(rows.schema)
    if files.exists(rows.sparkSession, path):
        rows = rows.join(
            reader.parquet(path).select(key).distinct(), key, "left_anti"
        ).select(*rows.columns)
    rows.write.parquet(path, mode="append", compression=COMPRESSION)
    return reader.parquet(path)


def distinct_days(rows: DataFrame, column: str) -> list[Day]:
    """Collect the distinct dates in a column. Dates have low cardinality, so this is safe for the driver."""
    return [row[0] for row in rows.select(column).distinct().collect()]


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table with one partition per period: the day or month of its date column.

    ``watch`` observes a monthly table's rows inside the write tasks, where Spark counts a retried task only once.
    ``in_date_order`` tells a daily table that incoming rows are already range-partitioned by date and need no shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str
    monthly: bool = False
    sort_by: Sequence[str] = ()
    watch: Callable[[DataFrame], DataFrame] = lambda rows: rows
    in_date_order: bool = False

    @property
    def _period_column(self) -> str:
        return "month" if self.monthly else self.date_column

    def _periods_of(self, days: Iterable[Day]) -> set[Day]:
        return {day.replace(day=1) if day and self.monthly else day for day in days}

    def folder(self, period: Day) -> str:
        """Return the partition path for the period that starts on the given date."""
        return f"{self.path}/{self._period_column}={period.isoformat() if period else NULL_PARTITION}"

    def periods(self, holding: str = "") -> set[Day]:
        """Return the start dates of existing partitions, optionally only those with an entry named ``holding``."""
        prefix = f"/{self._period_column}="
        paths = files.glob_paths(self.spark, f"{self.path}{prefix}*/{holding}")
        values = (path.rpartition(prefix)[2].partition("/")[0] for path in paths)
        return {
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def _data_folders(self, existing_periods: set[Day]) -> list[str]:
        return sorted(map(self.folder, existing_periods))

    def _scan(self, periods: set[Day]) -> DataFrame:
        if not (folders := self._data_folders(periods)):
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with batched_listing(self.spark):
            return reader.parquet(*folders).select(*self.schema.names)

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the whole table, or only the given days without listing the files of other partitions."""
        if days is None:
            return self._scan(self.periods())
        days = set(days)
        rows = self.read_periods(self._periods_of(days))
        if not self.monthly:
            return rows
        date_filter = F.col(self.date_column).isin(sorted(days - {None}))
        return rows.where(
            date_filter | F.isnull(self.date_column) if None in days else date_filter
        )

    def read_periods(self, periods: Iterable[Day]) -> DataFrame:
        """Read the full partitions for the given periods."""
        return self._scan(self.periods() & set(periods))

    def _write(self, rows: DataFrame, mode: str, *subpartition_cols: str) -> None:
        rows = rows.select(*self.schema.names, *subpartition_cols)
        partition_cols = [self._period_column, *subpartition_cols]
        options = {"compression": COMPRESSION, "partitionOverwriteMode": "dynamic"}
        if self.in_date_order and not self.monthly:
            sorted_df = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
            sorted_df.write.options(**options).parquet(self.path, mode, partition_cols)
            return
        if not self.monthly:
            write_folders(
                rows, self.path, mode, partition_cols, self.sort_by, **options
            )
            return
        # Split monthly partitions into files by day, so that readers can skip other days using Parquet statistics.
        rebalanced_df = rows.hint("rebalance", self.date_column).withColumn(
            "month", F.trunc(self.date_column, "month")
        )
        sorted_df = self.watch(rebalanced_df).sortWithinPartitions(
            *partition_cols, self.date_column, *self.sort_by
        )
        sorted_df.write.options(**options).parquet(self.path, mode, partition_cols)


class DatedTable(DatePartitionedTable):
    """A date-partitioned table that supports appends, partition overwrites and in-place revisions.

    Concurrent writers are not supported.
    """

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._finish_revisions()
        self._write(rows, "append")

    def replace(self, rows: DataFrame, periods: Iterable[Day] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others listed in ``periods``.

        Spark stages the new files and commits them last, so a failed job preserves the existing rows.
        """
        self._finish_revisions()
        self._swap_in(rows, periods)

    def _swap_in(self, rows: DataFrame, periods: Iterable[Day]) -> None:
        folders = self._data_folders(self.periods() & set(periods))
        old_files = {
            folder: files.glob_paths(self.spark, f"{folder}/*.parquet")
            for folder in folders
        }
        self._write(rows, "overwrite")
        for folder, paths in old_files.items():
            if paths and files.exists(self.spark, paths[0]):
                empty_df = create_local_dataframe(self.spark, [], self.schema).drop(
                    self._period_column
                )
                empty_df.write.parquet(
                    folder, mode="overwrite", compression=COMPRESSION
                )

    def upsert(self, rows: DataFrame, keys_df: DataFrame, days: Iterable[Day]) -> None:
        """Replace the existing rows that match ``keys_df`` with ``rows``. ``days`` lists the dates in ``keys_df``."""
        self.revise(
            days,
            lambda existing: existing.join(
                keys_df, keys_df.columns, "left_anti"
            ).unionByName(rows),
        )

    def revise(
        self,
        days: Iterable[Day],
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the partitions containing ``days`` by applying ``transform`` to their existing rows.

        The new rows depend on the ones they replace, so they are staged first. If the overwrite is interrupted,
        the next write completes it from the staged copy. Passing a ``batch_id`` makes the revision idempotent:
        it is applied only once, even if the batch is replayed.
        """
        self._finish_revisions()
        periods = self._periods_of(days)
        if not periods or (
            batch_id is not None
            and files.has_marker(self.spark, self._batches, str(batch_id))
        ):
            return
        revision = files.ManagedFolder(self.spark, self.path, "_revision")
        try:
            transform(self.read_periods(periods)).select(
                *self.schema.names
            ).write.parquet(f"{revision.path}/rows")
        except Exception:
            revision.remove()
            raise
        manifest = {
            "periods": [period and period.isoformat() for period in periods],
            "batch_id": batch_id,
        }
        files.write_text(
            self.spark,
            f"{revision.path}/note.json",
            json.dumps(manifest | {"view": self._view}),
        )
        files.write_marker(self.spark, revision.path, "saved")
        self._publish(revision.path)
        revision.remove()

    @property
    def _batches(self) -> str:
        return f"{self.path}/_applied_batches"

    @property
    def _view(self) -> dict:
        """The fields that restrict this instance to a subset of the table. A revision commits to its original view."""
        return {}

    def _publish(self, revision_path: str) -> None:
        manifest = json.loads(files.read_text(self.spark, f"{revision_path}/note.json"))
        rows = self.spark.read.schema(self.schema).parquet(f"{revision_path}/rows")
        periods = [
            period and date.fromisoformat(period) for period in manifest["periods"]
        ]
        replace(self, **manifest.get("view", {}))._swap_in(rows, periods)
        if manifest["batch_id"] is not None:
            files.write_marker(self.spark, self._batches, str(manifest["batch_id"]))
        files.write_marker(self.spark, revision_path)

    def _finish_revisions(self) -> None:
        for marker in files.glob_paths(self.spark, f"{self.path}/_revision-*/saved"):
            revision_path = marker.rpartition("/")[0]
            if not files.has_marker(self.spark, revision_path):
                self._publish(revision_path)


@dataclass(frozen=True, kw_only=True)
class BucketedTable(DatedTable):
    """A table whose date partitions are split into buckets by a hash of ``key``. ``n_buckets`` must never change.

    Setting ``buckets`` gives a view of only those buckets: reads and rewrites skip all the others.
    """

    key: str
    n_buckets: int
    buckets: Sequence[int] | None = None

    def for_keys_of(self, rows: DataFrame) -> Self:
        """Return a view of the buckets for the keys in ``rows``. Only rows in those buckets may be written to it."""
        return replace(
            self,
            buckets=[row[0] for row in rows.select(self._bucket).distinct().collect()],
        )

    @property
    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.key).cast(self.schema[self.key].dataType)),
            F.lit(self.n_buckets),
        )

    @property
    def _view(self) -> dict:
        return {"buckets": self.buckets}

    def _data_folders(self, existing_periods: set[Day]) -> list[str]:
        bucket_glob = (
            "*"
            if self.buckets is None
            else "{" + ",".join(map(str, self.buckets)) + "}"
        )
        partition_paths = super()._data_folders(existing_periods)
        return [
            folder
            for path in partition_paths
            for folder in files.glob_paths(
                self.spark, f"{path}/key_bucket={bucket_glob}"
            )
        ]

    def _write(self, rows: DataFrame, mode: str, *subpartition_cols: str) -> None:
        super()._write(
            rows.withColumn("key_bucket", self._bucket),
            mode,
            "key_bucket",
            *subpartition_cols,
        )


class BatchTable(DatedTable):
    """A table for streaming appends, where each row is tagged with the ``batch_id`` that wrote it."""

    def begin(self, batch_id: int, days: Sequence[Day]) -> DataFrame:
        """Begin a batch covering ``days``, and return the rows that previous batches wrote for those days.

        Rows from an earlier attempt at the same batch are rolled back, so a replay creates no duplicates.
        Partitions with many small files are compacted, which bounds the cost of file listing per batch.
        """
        self._finish_revisions()
        marker_path = f"{self.path}/_latest_batch"
        # An interrupted write leaves the marker empty, so an earlier attempt cannot be ruled out.
        if files.exists(self.spark, marker_path) and files.read_text(
            self.spark, marker_path
        ) in ("", str(batch_id)):
            is_same_batch = F.col("batch_id") == batch_id
            affected_days = distinct_days(
                self.read().where(is_same_batch), self.date_column
            )
            self.revise(affected_days, lambda existing: existing.where(~is_same_batch))
        files.write_text(self.spark, marker_path, str(batch_id))
        existing_days = self.periods() & self._periods_of(days)
        self.revise(
            [day for day in existing_days if self._n_writes(day) >= MAX_WRITES_PER_DAY],
            lambda df: df,
        )
        return self.read(days).drop("batch_id")

    def add(
        self,
        rows: DataFrame,
        batch_id: int,
        days: Sequence[Day],
        in_date_order: bool = False,
    ) -> DataFrame:
        """Append rows for the batch started with ``begin``, and read them back."""
        replace(self, in_date_order=in_date_order).append(
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        return self.read(days).where(F.col("batch_id") == batch_id).drop("batch_id")

    def _n_writes(self, period: Day) -> int:
        """Count the write jobs in a partition, using the job UUID that Spark puts in each file name."""
        paths = files.glob_paths(self.spark, f"{self.folder(period)}/part-*")
        return len(
            {
                re.search(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}", files.base_name(path))[0]
                for path in paths
            }
        )
