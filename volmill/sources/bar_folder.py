"""Read and write the bar vendor's folder of daily gzip CSV files, ``YYYY/MM/YYYY-MM-DD.csv.gz``.

Gzip is not splittable, so a very large day may be a folder of that name whose part files each have a header. A day
that could not be fetched has an error file ``YYYY-MM-DD.csv.gz.error`` containing the reason.

As DataFrames, the folder is a file listing (``object_key``, ``header_line``, ``read_error``) plus the data lines
after the headers (``object_key``, ``line_text``). This module converts in both directions.
"""

import gzip
import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volmill.functions.text import extract_file_date
from volmill.operators.bar_lines import dated_files, each_line
from volmill.operators.dedup import union_by_name
from volmill.schemas import BOOL, DATE, INT, TEXT, columns
from volmill.sources import files
from volmill.sources.file_sets import FileSet, FileOpener, file_name
from volmill.sources.scratch import materialize, create_scratch_folder
from volmill.sources.values import create_local_dataframe

LINES_PER_PART = 5_000_000
BLOCK_CHARS = 1 << 20
BLOCK_SCHEMA = columns(header_line=TEXT, block=TEXT, is_end=BOOL, read_error=TEXT)


class Delivery(NamedTuple):
    """Read result: one row per file, the lines of readable days, and each day's error (if any) and valid line count."""

    listing: DataFrame
    lines: DataFrame
    days: dict[date, tuple[str | None, int]]

    @property
    def usable_days(self) -> list[date]:
        """The days whose files were all read without errors."""
        return [day for day, (error, _) in self.days.items() if error is None]


def object_key(day: date) -> str:
    """Return the path of a day's file relative to the bar folder."""
    return f"{day.year:04d}/{day.month:02d}/{day.isoformat()}.csv.gz"


def _read_line_blocks(open_file: FileOpener) -> Iterator[list[dict]]:
    """Yield a gzip file's lines in blocks, each with the header, then an end-of-file row with any read error.

    Only errors specific to the file are caught. Network errors fail the task so that Spark retries it.
    """
    header = error = None
    try:
        with open_file() as file, gzip.open(
            file, "rt", encoding="utf-8-sig", errors="replace"
        ) as stream:
            header = stream.readline().removesuffix("\n")
            while block := stream.read(BLOCK_CHARS) + stream.readline():
                yield [
                    {
                        "header_line": header,
                        "block": block.removesuffix("\n"),
                        "is_end": False,
                    }
                ]
    except EOFError:
        error = "Unexpected end of the file"
    except (gzip.BadGzipFile, zlib.error, FileNotFoundError, PermissionError) as exc:
        error = str(exc)
    yield [{"header_line": header, "is_end": True, "read_error": error}]


def read_bar_folder(
    spark: SparkSession,
    folder: str,
    days: Sequence[date],
    sift: Callable[[DataFrame], DataFrame] = each_line,
) -> Delivery:
    """Read the requested days that exist in the folder, opening and decompressing each file once on the executors.

    ``sift`` splits blocks into lines, like ``each_line``, and may also filter lines or set a file's ``read_error``.
    A file that cannot be fully read also gets a ``read_error``. It is not retried, and its day's lines are dropped.
    """
    months = {object_key(day).rpartition("/")[0] for day in days}
    paths = [
        path
        for month in months
        for path in files.glob_paths(spark, f"{folder}/{month}/*")
    ]
    paths_by_key = {"/".join(path.split("/")[-3:]): path for path in paths}
    file_set = FileSet(
        spark,
        [
            files.literal(paths_by_key[key])
            for day in days
            if (key := object_key(day)) in paths_by_key
        ],
    )
    file_date = extract_file_date(
        file_name(files.qualify_path(spark, folder).count("/") + 4)
    ).alias("file_date")
    blocks = file_set.open_each(file_set.listing(), _read_line_blocks, BLOCK_SCHEMA)
    lines = materialize(
        sift(
            blocks.select(
                F.col("path").alias("object_key"), file_date, *BLOCK_SCHEMA.names
            )
        )
    )

    daily_stats = (
        lines.groupBy("file_date")
        .agg(F.min("read_error"), F.count_if("is_sound"))
        .collect()
    )
    results = {day: (error, n_valid) for day, error, n_valid in daily_stats}
    error_paths = {
        day: paths_by_key[key]
        for day in set(days) - results.keys()
        if (key := f"{object_key(day)}.error") in paths_by_key
    }
    results |= {
        day: (files.read_text(spark, error_path), 0)
        for day, error_path in error_paths.items()
    }
    is_failed_day = F.col("file_date").isin(
        [day for day, error, _ in daily_stats if error is not None]
    )
    return Delivery(
        lines.where("is_end"), lines.where(~F.col("is_end") & ~is_failed_day), results
    )


def write_bar_folder(
    listing: DataFrame,
    lines: DataFrame,
    folder: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Restore the daily files of an archived delivery into ``folder``, with lines in ``line_id`` order."""
    spark = listing.sparkSession
    files_with_counts = dated_files(listing).join(
        lines.groupBy("object_key").count(), "object_key", "left"
    )
    write_plan = []
    for file in files_with_counts.collect():
        if file.read_error is None:
            n_parts = math.ceil((file["count"] or 1) / lines_per_part)
            write_plan.append(
                (file.object_key, file.file_date, file.header_line, n_parts)
            )
        else:
            files.write_text(
                spark, f"{folder}/{file.object_key}.error", file.read_error
            )

    plan_df = create_local_dataframe(
        spark,
        write_plan,
        columns(object_key=TEXT, day=DATE, header_line=TEXT, n_parts=INT),
    )
    headers = plan_df.selectExpr(
        "day", "explode(sequence(0, n_parts - 1)) AS part", "header_line AS line_text"
    )
    data_lines = lines.join(plan_df, "object_key").withColumn(
        "part", F.pmod(F.hash("line_id"), "n_parts")
    )
    staging_dir = create_scratch_folder(spark, "bar-files")
    (
        union_by_name(
            [headers, data_lines.select("day", "part", "line_text", "line_id")]
        )
        .repartition(
            max(
                spark.sparkContext.defaultParallelism,
                sum(entry[-1] for entry in write_plan),
            ),
            "day",
            "part",
        )
        .sortWithinPartitions("day", "part", F.asc_nulls_first("line_id"))
        .drop("line_id")
        .write.mode("append")
        .partitionBy("day", "part")
        .option("maxRecordsPerFile", 0)
        .text(staging_dir, compression="gzip")
    )
    for key, day, _, n_parts in write_plan:
        (staged_path,) = files.glob_paths(
            spark, f"{staging_dir}/day={day}" + ("/part=0/*.gz" if n_parts == 1 else "")
        )
        files.move(spark, staged_path, f"{folder}/{key}")
