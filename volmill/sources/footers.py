"""Read Parquet footer metadata on the executors. Only the footer is read, regardless of file size."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from volmill.schemas import LONG, TEXT, columns
from volmill.sources import files
from volmill.sources.file_sets import FileSet, FileOpener

FOOTER_SCHEMA = columns(
    layout=BinaryType(),
    file_columns=ArrayType(columns(name=TEXT, type=TEXT)),
    n_rows=LONG,
    error=TEXT,
)


def _read_footer(open_file: FileOpener) -> Iterator[list[dict]]:
    try:
        with open_file() as file:
            parquet_file = pq.ParquetFile(file)
            file_schema = parquet_file.schema_arrow.remove_metadata()
            n_rows = parquet_file.metadata.num_rows
    except (pa.ArrowException, OSError) as exc:
        yield [{"error": f"no readable Parquet file: {exc}"}]
    else:
        file_columns = [
            {"name": field.name, "type": str(field.type)} for field in file_schema
        ]
        yield [
            {
                "layout": file_schema.serialize().to_pybytes(),
                "file_columns": file_columns,
                "n_rows": n_rows,
            }
        ]


def read_footers(file_set: FileSet, selected_files: DataFrame) -> DataFrame:
    """Add ``file_columns`` and ``n_rows`` to the selected listing rows, or an ``error`` if the footer is unreadable.

    Files with the same ``layout`` have the same schema, so one scan can read them all.
    """
    return file_set.open_each(selected_files, _read_footer, FOOTER_SCHEMA, brief=True)


def group_paths_by_schema(footers: DataFrame) -> list[tuple[pa.Schema, list[str]]]:
    """Collect the file paths for each schema, as Spark's reader needs them. Raise if any file has an ``error``."""
    paths = F.sort_array(F.collect_list("path"))
    first_error = F.min(F.concat("path", F.lit(": "), "error"))
    groups = sorted(
        footers.groupBy("layout").agg(paths, first_error).collect(),
        key=lambda group: group[1],
    )
    if errors := [error for *_, error in groups if error]:
        raise ValueError(errors[0])
    return [
        (pa.ipc.read_schema(pa.py_buffer(schema_bytes)), list(map(files.path_of, uris)))
        for schema_bytes, uris, _ in groups
    ]


def flag_incomplete_reads(footers: DataFrame) -> DataFrame:
    """Set ``error`` where ``n_read``, from a scan that ignores corrupt files, differs from the footer's row count."""
    n_read = F.coalesce("n_read", F.lit(0))
    row_count_error = F.when(
        n_read != F.col("n_rows"),
        F.format_string("%d of %d rows can be read", n_read, "n_rows"),
    )
    return footers.withColumn("error", F.coalesce("error", row_count_error)).drop(
        "n_read"
    )
