"""File listings as DataFrames, so files can be selected with joins and opened on the executors.

A file is identified by its ``path``, ``size`` and ``modified_at``. Listing files does not open them.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from volmill.operators.dedup import anti_join_on_keys
from volmill.schemas import INSTANT, LONG, TEXT, columns
from volmill.session import batched_listing
from volmill.sources import files
from volmill.sources.scratch import materialize

FILE_IDENTITY_SCHEMA = columns(path=TEXT, size=LONG, modified_at=INSTANT)
MAX_BROADCAST_FILES = 1_000_000

FileOpener = Callable[[], pa.NativeFile]
FileHandler = Callable[[FileOpener], Iterable[list[dict]]]


def _normalize_uri(uri_expr: str) -> Column:
    return F.expr(f"replace({uri_expr}, ':///', ':/')").alias("path")


def file_path() -> Column:
    """Return the source file ``path`` of each scanned row."""
    return _normalize_uri("_metadata.file_path")


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded string, returning it unchanged if the encoding is malformed."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def file_name(depth: int = -1) -> Column:
    """Return the percent-decoded ``path`` segment at the 1-based index ``depth`` (the last by default)."""
    return percent_decode(F.split_part("path", F.lit("/"), F.lit(depth)))


def with_file_number(listing: DataFrame, after: int = 0) -> DataFrame:
    """Add ``file_no``, ordered by modification time and path. One task can sort a listing that one process built."""
    return listing.withColumn(
        "file_no",
        F.row_number().over(Window.orderBy("modified_at", "path")).cast(LONG) + after,
    )


def join_file_metadata(
    rows: DataFrame, file_metadata: DataFrame, n_files: int
) -> DataFrame:
    """Join rows to the metadata of at most ``n_files`` files, broadcasting it if small enough to avoid a shuffle."""
    return rows.join(
        F.broadcast(file_metadata) if n_files <= MAX_BROADCAST_FILES else file_metadata,
        "path",
    )


def find_new_or_changed_files(listing: DataFrame, known_files: DataFrame) -> DataFrame:
    """Return the listed files that are missing from ``known_files`` or differ in size or modification time."""
    return anti_join_on_keys(listing, known_files, FILE_IDENTITY_SCHEMA.names)


def _resolve_filesystem(
    uri: str, get_filesystem: Callable[[str], tuple[FileSystem, str]]
) -> tuple[FileSystem, str]:
    parts = urlsplit(re.sub("^s3[an]:", "s3:", uri))
    fs, root = get_filesystem(f"{parts.scheme}://{parts.netloc}/")
    return fs, root.rstrip("/") + unquote(parts.path)


def _arrow_reaches(uri: str) -> bool:
    try:
        fs, path = _resolve_filesystem(uri, FileSystem.from_uri)
        return fs.get_file_info(path).type == FileType.File
    except (pa.ArrowException, OSError):
        return False


def _apply_file_handler(
    batches: Iterator[pa.RecordBatch], handler: FileHandler, handler_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    get_filesystem = cache(FileSystem.from_uri)

    def open_file(file_row: pa.RecordBatch) -> pa.NativeFile:
        if "content" in file_row.schema.names:
            return pa.BufferReader(file_row["content"][0].as_buffer())
        fs, path = _resolve_filesystem(file_row["path"][0].as_py(), get_filesystem)
        return fs.open_input_file(path)

    for file_row in (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    ):
        metadata = file_row.select(
            [name for name in file_row.schema.names if name != "content"]
        )
        for rows in filter(None, handler(partial(open_file, file_row))):
            arrays = (
                metadata.take([0] * len(rows)).columns
                + pa.RecordBatch.from_pylist(rows, handler_schema).columns
            )
            yield pa.record_batch(
                arrays, names=metadata.schema.names + handler_schema.names
            )


class FileSet:
    """A snapshot of the files at or under the given glob patterns whose names match ``name_pattern``."""

    def __init__(
        self,
        spark: SparkSession,
        patterns: str | Sequence[str],
        name_pattern: str = "*",
    ):
        self.spark = spark
        self._name_pattern = name_pattern
        patterns = [patterns] if isinstance(patterns, str) else patterns
        self.patterns = [
            pattern for pattern in patterns if files.has_match(spark, pattern)
        ]
        with batched_listing(spark):
            self._found = self.reader().load(self.patterns, "binaryFile")
        # Keep the URIs in the JVM, which holds them for the scan anyway. Fetching them would cost one Py4J call each.
        self._uris = self._found._jdf.inputFiles()

    def __len__(self) -> int:
        return len(self._uris)

    def reader(self) -> DataFrameReader:
        """Return a reader configured to find these files when loading ``patterns``."""
        return self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=self._name_pattern
        )

    def listing(self) -> DataFrame:
        """Return each file's path, size and modification time. Spark skips empty files, so their time is null."""
        jvm = self.spark._jvm
        uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(self._uris)
        uris_jdf = self.spark._jsparkSession.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF()
        paths = DataFrame(uris_jdf, self.spark).select(_normalize_uri("value"))
        metadata = self._found.select(
            file_path(),
            F.expr("length AS size"),
            F.expr("modificationTime AS modified_at"),
        )
        by_path = paths.unionByName(metadata, allowMissingColumns=True).groupBy("path")
        return by_path.agg(
            F.expr("coalesce(max(size), 0) AS size"),
            F.max("modified_at").alias("modified_at"),
        )

    def open_each(
        self,
        selected_files: DataFrame,
        handler: FileHandler,
        handler_schema: StructType,
        brief: bool = False,
    ) -> DataFrame:
        """Run ``handler`` on the executors for each selected listing row, passing it a function that opens the file.

        The handler yields lists of rows matching ``handler_schema``, and each row also gets the file's listing columns.
        Files of any size are streamed through Arrow's file systems. If only Hadoop supports the file system, Spark
        loads each whole file into memory instead, which limits files to 2 GB. Set ``brief`` when handling a file costs
        less than starting a task, to run just one task per core.
        """
        output_schema = columns(selected_files.schema, handler_schema)
        arrow_schema = to_arrow_schema(handler_schema)
        filesystems = {urlsplit(pattern)[:2] for pattern in self.patterns}
        if not self or len(filesystems) == 1 and _arrow_reaches(self._uris[0]):
            n_partitions = (
                1 if brief else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )
            input_df = selected_files.repartition(
                max(n_partitions, self.spark.sparkContext.defaultParallelism)
            )
        else:
            input_df = self._with_content(materialize(selected_files))
        return input_df.mapInArrow(
            lambda batches: _apply_file_handler(batches, handler, arrow_schema),
            output_schema,
        )

    def _with_content(self, selected_files: DataFrame) -> DataFrame:
        paths = [
            files.literal(files.path_of(uri))
            for (uri,) in selected_files.select("path").toLocalIterator()
        ]
        contents = (
            self.reader().load(paths, "binaryFile").select(file_path(), "content")
        )
        return (
            selected_files.where("size = 0")
            .withColumn("content", F.lit(b""))
            .unionByName(contents.join(selected_files, "path"))
        )
