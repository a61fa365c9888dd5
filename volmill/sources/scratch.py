"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from volmill.session import temporary_setting
from volmill.sources.files import ManagedFolder, qualify_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="volmill-"))
    return sc.getCheckpointDir()


def _create_managed_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    folder = ManagedFolder(spark, _shared_scratch_root(spark), f"volmill-{purpose}")
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return _create_managed_folder(spark, purpose).path


class ScratchSpace:
    """A group of scratch tables, deleted on ``remove``, at the end of a ``with`` block, or on application exit."""

    def __init__(self, spark: SparkSession):
        self._folder = _create_managed_folder(spark, "tables")
        self._numbers = itertools.count()

    def table(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` to a scratch table and read it back. Shuffle files are cleaned up right after the write."""
        spark = rows.sparkSession
        path = f"{self._folder.path}/{next(self._numbers)}"
        with temporary_setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
            rows.write.parquet(path, partitionBy=list(partition_by))
        return spark.read.schema(rows.schema).parquet(path)

    def buckets(
        self, rows: DataFrame, keys: Sequence[str], n_buckets: int
    ) -> DataFrame:
        """Like ``table``, but bucketed so that grouping or joining by ``keys`` avoids a shuffle.

        Spark's planner only gets bucketing metadata from the catalog, so the table is registered until it is loaded.
        """
        spark = rows.sparkSession
        table_name = f"volmill_scratch_{uuid.uuid4().hex}"
        path = qualify_path(spark, f"{self._folder.path}/{next(self._numbers)}")
        with temporary_setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
            rows.write.bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(
                table_name, "parquet", path=path
            )
        bucketed_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df

    def remove(self) -> None:
        """Delete the scratch tables. They must not be read afterwards."""
        self._folder.remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table that lasts until the application exits, and read it back.

    This truncates the lineage and survives executor loss. Unlike a cache or checkpoint, it also gives the planner
    accurate size statistics, so a later join broadcasts the table only if it really is small, and can otherwise
    split skewed partitions on the other side.
    """
    return ScratchSpace(rows.sparkSession).table(rows)
