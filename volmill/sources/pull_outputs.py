"""Read and write the output of a quote pull."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from volmill.functions import exactly
from volmill.operators.pulls import Pull
from volmill.schemas import QUOTES
from volmill.session import batched_listing
from volmill.sources import files
from volmill.sources.tables import (
    COMPRESSION,
    PAGE_CHECKSUM_OPTIONS,
    overwrite_safely,
    write_folders,
)
from volmill.sources.values import create_local_dataframe

# The CSV options preserve whitespace, quote characters, line breaks and the distinction between null and empty strings.
WRITE_OPTIONS = {
    "parquet": {"compression": COMPRESSION},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
READ_OPTIONS = {
    "parquet": PAGE_CHECKSUM_OPTIONS,
    "csv": {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"},
}
# On local or mounted disks Hadoop writes a checksum sidecar for each file, doubling a pull's file count. Parquet
# has page-level checksums, so it does not need the sidecars. Other file systems are unaffected.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


@dataclass(frozen=True)
class PullOutput:
    """The output subfolder of ``folder`` for one pull and file format, named after both.

    ``schema`` lists the quote columns followed by any extra columns from the pull's source.
    """

    spark: SparkSession
    folder: str
    pull: Pull
    file_format: str = "parquet"
    schema: StructType = QUOTES

    def __post_init__(self):
        if self.file_format not in WRITE_OPTIONS:
            raise ValueError(
                f"Unknown format {self.file_format!r}; use one of {', '.join(WRITE_OPTIONS)}"
            )

    @property
    def name(self) -> str:
        """The subfolder's name."""
        return f"pull={self.pull.label}_{self.file_format}"

    @property
    def path(self) -> str:
        """The subfolder's path."""
        return f"{self.folder}/{self.name}"

    def replace_symbols(self, quotes: DataFrame, in_symbol_order: bool = False) -> None:
        """Overwrite the partitions of the symbols in ``quotes``, leaving all other partitions unchanged.

        A large symbol is split across several files. Spark commits the new files last, so a failed job changes
        nothing. Set ``in_symbol_order`` to skip the shuffle when the quotes are already range-partitioned by symbol.
        """
        options = {
            "format": self.file_format,
            "partitionOverwriteMode": "dynamic",
            **WRITE_OPTIONS[self.file_format],
        }
        if self.file_format == "parquet":
            options |= NO_CHECKSUM_FILES
        if in_symbol_order:
            sorted_quotes = quotes.sortWithinPartitions("symbol", "c_date")
            sorted_quotes.write.save(
                self.path, mode="overwrite", partitionBy=["symbol"], **options
            )
        else:
            write_folders(
                quotes, self.path, "overwrite", ["symbol"], ["c_date"], **options
            )

    def replace_whole(self, quotes: DataFrame) -> None:
        """Overwrite the entire output without partitioning by symbol."""
        options = {
            "format": self.file_format,
            "mode": "overwrite",
            **WRITE_OPTIONS[self.file_format],
        }
        overwrite_safely(
            quotes, self.path, lambda df: df.write.save(self.path, **options)
        )

    def finish(self, list_id: str) -> None:
        """Write a completion marker with a unique token to record that every symbol in a ticker list was loaded."""
        files.write_text(
            self.spark,
            f"{self.path}/{files.FINISHED_MARKER}_{list_id}",
            uuid.uuid4().hex,
        )

    def finished_lists(self) -> dict[str, str]:
        """Return the completion token of each fully loaded ticker list, keyed by list ID."""
        markers = files.glob_paths(self.spark, f"{self.path}/{files.FINISHED_MARKER}_*")
        return {
            path.rpartition("_")[2]: files.read_text(self.spark, path)
            for path in markers
        }

    def is_started(self) -> bool:
        """Return whether any run has started writing the output."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the stored quotes, or return an empty DataFrame if nothing has been written."""
        if not self.is_started():
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.options(**READ_OPTIONS[self.file_format])
        with batched_listing(self.spark):
            return reader.load(self.path, self.file_format, self.schema).select(
                *map(exactly, self.schema.names)
            )
