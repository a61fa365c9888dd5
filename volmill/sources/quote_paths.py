"""Derive a quote's symbol from its file ``path``, and its ingestion order from its file and row position."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from volmill.functions.text import ISO_DATE_PATTERN
from volmill.sources.file_sets import file_name, percent_decode

# Loader files are named PREFIX_SYMBOL_START_END_TAG.parquet. Multi-symbol files use COMBINED_SYMBOL as the symbol.
LOADER_FILENAME_PATTERN = (
    rf"(?s)\A[^_]*_(.*)_{ISO_DATE_PATTERN}_{ISO_DATE_PATTERN}_.*\.parquet\z"
)
COMBINED_SYMBOL = "ALL"
# Position-based sequence numbers start above any assigned by a loader, with ROWS_PER_FILE values reserved per file.
FIRST_POSITION, ROWS_PER_FILE = 2**62, 2**34


def folder_symbol() -> Column:
    """Extract the symbol from a ``symbol=...`` partition folder, which is encoded by the writer and again in the URI."""
    return percent_decode(
        percent_decode(
            F.nullif(F.regexp_extract("path", ".*/symbol=([^/]*)/", 1), F.lit(""))
        )
    )


def name_symbol() -> Column:
    """Extract the symbol from a loader file name, where characters invalid in file names may be percent-encoded."""
    return F.when(
        file_name().rlike(LOADER_FILENAME_PATTERN),
        percent_decode(F.regexp_extract(file_name(), LOADER_FILENAME_PATTERN, 1)),
    )


def ingest_seq_from_position() -> Column:
    """Build an ``ingest_seq`` that orders quotes by ``file_no``, then by ``row_no`` within the file."""
    return F.expr(f"{FIRST_POSITION} + file_no * {ROWS_PER_FILE} + row_no")
