"""Run streaming jobs on an input directory and replay historical data through them."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from volmill.schemas import LONG, columns
from volmill.sources import files
from volmill.sources.scratch import create_scratch_folder
from volmill.sources.tables import BatchTable, BucketedTable
from volmill.sources.warehouse import Warehouse

CORES_PER_KEY_BUCKET = 4
MAX_KEY_BUCKETS = 256


class StreamJob(ABC):
    """Base class for streaming jobs that read Parquet files. Tables and checkpoints live in ``streams/<name>``."""

    name: str
    input_schema: StructType
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.folder = warehouse.path("streams", self.name)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in Structured Streaming, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def _batch_table(
        self, name: str, schema: StructType, date_column: str, *sort_by: str
    ) -> BatchTable:
        table_schema = columns(schema, batch_id=LONG)
        return BatchTable(
            self.spark,
            f"{self.folder}/{name}",
            table_schema,
            date_column,
            sort_by=sort_by,
        )

    def _result_table(
        self, name: str, schema: StructType, date_column: str, key: str
    ) -> BucketedTable:
        path = f"{self.folder}/{name}"
        return BucketedTable(
            self.spark,
            path,
            schema,
            date_column,
            key=key,
            n_buckets=self._n_key_buckets(),
        )

    def _n_key_buckets(self) -> int:
        """Return the bucket count, sized for the cluster on first use and persisted so that it never changes."""
        metadata_path = f"{self.folder}/_key_buckets"
        if not (
            files.exists(self.spark, metadata_path)
            and files.read_text(self.spark, metadata_path)
        ):
            n_buckets = math.ceil(
                self.spark.sparkContext.defaultParallelism / CORES_PER_KEY_BUCKET
            )
            files.write_text(
                self.spark, metadata_path, str(min(n_buckets, MAX_KEY_BUCKETS))
            )
        return int(files.read_text(self.spark, metadata_path))

    def _launch(
        self, inbox: str, max_files_per_batch: int | None, **trigger_options
    ) -> StreamingQuery:
        # Without a large maxFileAge, Spark would ignore a late-arriving file that kept its old modification time.
        reader = self.spark.readStream.schema(self.input_schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return (
            self.prepare(reader.parquet(inbox))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger_options)
            .start()
        )

    def start(
        self,
        inbox: str,
        every: str = "1 minute",
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that polls ``inbox`` for new files, resuming from the checkpoint."""
        return self._launch(inbox, max_files_per_batch, processingTime=every)

    def catch_up(self, inbox: str, max_files_per_batch: int | None = None) -> None:
        """Process the files added to ``inbox`` since the last checkpoint, then stop."""
        self._launch(inbox, max_files_per_batch, availableNow=True).awaitTermination()


def filter_batch_key_range(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows whose ``key`` is null or within the batch's min/max key range.

    The predicate is pushed down to the scan. When files are sorted by the key, a batch with a few late-arriving
    rows reads only the Parquet pages covering that range instead of the whole day's data.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return stored_df.where(
        F.col(key).between(F.lit(min_key), F.lit(max_key)) | F.isnull(key)
    )


def replay(
    job: StreamJob, history_df: DataFrame, arrival_order: Column, n_chunks: int = 3
) -> DataFrame:
    """Replay historical data through a new job in chunks, and return the job's result.

    The chunks are of similar size and ordered by the numeric ``arrival_order`` column. The job stops after each
    chunk and resumes from its checkpoint for the next.
    """
    spark = history_df.sparkSession
    quantiles = [index / n_chunks for index in range(1, n_chunks + 1)]
    upper_bounds = (
        history_df.select(F.percentile_approx(arrival_order, quantiles, 100)).first()[0]
        or []
    )
    chunk_cases = [
        F.when(arrival_order <= bound, index)
        for index, bound in enumerate(upper_bounds[:-1])
    ]
    chunk_id = F.coalesce(*chunk_cases, F.lit(n_chunks - 1))

    staging_dir = create_scratch_folder(spark, "deliveries")
    inbox = create_scratch_folder(spark, "inbox")
    for index in range(n_chunks):
        # Write each chunk separately: a single partitioned write would make every task sort all its input rows.
        chunk_df = history_df.where(chunk_id == index).select(*job.input_schema.names)
        if not chunk_df.isEmpty():
            chunk_df.write.parquet(f"{staging_dir}/delivery={index}")
            files.move(
                spark, f"{staging_dir}/delivery={index}", f"{inbox}/delivery-{index}"
            )
            job.catch_up(inbox)
    return job.result()
