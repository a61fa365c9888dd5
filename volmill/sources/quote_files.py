"""Read raw quote files with schema drift, where column names and types differ between files."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from volmill.functions.numeric import finite_or_null, parse_double
from volmill.functions.text import parse_iso_date
from volmill.functions.time import millis_to_date, int_div
from volmill.operators.dedup import union_batches
from volmill.schemas import (
    DATE,
    DOUBLE,
    INSTANT,
    LONG,
    QUOTE_FIELDS,
    TEXT,
    WALL_CLOCK,
    columns,
)
from volmill.sources import files
from volmill.sources.file_sets import file_path, with_file_number, join_file_metadata
from volmill.sources.footers import group_paths_by_schema, read_footers
from volmill.sources.quote_paths import (
    COMBINED_SYMBOL,
    folder_symbol,
    name_symbol,
    ingest_seq_from_position,
)
from volmill.sources.scans import parquet_files, read_same_schema_files
from volmill.sources.scratch import materialize
from volmill.sources.values import create_local_dataframe

KNOWN_COLUMNS = columns(columns(symbol=TEXT), QUOTE_FIELDS)
TYPED_COLUMNS = columns(KNOWN_COLUMNS, ingest_seq=LONG, received_at=INSTANT)


def _safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value to ``target_type``, returning null if the conversion is ambiguous or would require rounding."""
    if target_type in (LONG, DOUBLE) and (
        source_type == TEXT or isinstance(source_type, NumericType)
    ):
        double_value = (
            parse_double(value)
            if source_type == TEXT
            else finite_or_null(value.cast(DOUBLE))
        )
        if target_type == DOUBLE or isinstance(source_type, IntegralType):
            return double_value if target_type == DOUBLE else value.cast(LONG)
        exact_value = (
            value.try_cast("decimal(38, 19)") if source_type == TEXT else value
        )
        long_value = exact_value.try_cast(LONG)
        in_range = F.lit(source_type == TEXT) | (double_value < 2.0**63)
        return F.when(
            double_value.isNotNull()
            & in_range
            & (long_value == exact_value)
            & (long_value == double_value),
            long_value,
        )
    if source_type == target_type:
        return value
    if (
        source_type == WALL_CLOCK
        and target_type in (DATE, INSTANT)
        or (source_type, target_type) == (TEXT, INSTANT)
    ):
        return value.try_cast(target_type)
    if target_type == DATE and source_type in (TEXT, INSTANT):
        return (
            parse_iso_date(F.substring(value, 1, 10))
            if source_type == TEXT
            else millis_to_date(F.unix_millis(value))
        )
    return F.lit(None).cast(target_type)


def _read_positional_columns(
    spark: SparkSession,
    column_names: Sequence[str],
    paths: Sequence[str],
    skip_damage: bool,
) -> DataFrame:
    """Read files that share a schema, renaming columns by position and appending ``path`` and ``row_no``."""

    def read(session: SparkSession) -> DataFrame:
        df = read_same_schema_files(session, paths, skip_damage).select(
            "*", file_path(), F.col("_metadata.row_index") + 1
        )
        return df.toDF(
            *(f"c{position}" for position in range(len(column_names))), "path", "row_no"
        )

    if len({name.lower() for name in column_names}) == len(column_names):
        return read(spark)
    # Only a case-sensitive session can read a file with both "Bid" and "bid".
    case_sensitive_session = spark.newSession()
    case_sensitive_session.conf.set("spark.sql.caseSensitive", "true")
    return read_same_schema_files(
        spark,
        list(
            map(files.path_of, materialize(read(case_sensitive_session)).inputFiles())
        ),
    )


def _cast_quote_columns(
    df: DataFrame, file_schema: pa.Schema, keep_unknown: bool
) -> DataFrame:
    source_cols = {}
    for position, field in enumerate(file_schema):
        value, data_type = F.col(f"c{position}"), df.schema[f"c{position}"].dataType
        if data_type == LONG and pa.types.is_timestamp(field.type):
            # Spark reads the nanosecond timestamps written by pandas as longs.
            value, data_type = F.timestamp_micros(int_div(value, 1000)), INSTANT
        source_cols.setdefault(field.name.encode().lower().decode(), (value, data_type))

    filename_symbol = (
        F.nullif("name_symbol", F.lit(COMBINED_SYMBOL))
        if "symbol" in source_cols
        else F.col("name_symbol")
    )
    known_cols = {
        field.name: _safe_cast(
            *source_cols.pop(field.name, (F.lit(None), None)), field.dataType
        )
        for field in TYPED_COLUMNS
    }
    known_cols |= {
        "symbol": F.coalesce("folder_symbol", filename_symbol, known_cols["symbol"]),
        "ingest_seq": F.coalesce(known_cols["ingest_seq"], ingest_seq_from_position()),
        "file_no": F.col("file_no"),
        "row_no": F.col("row_no"),
    }
    unknown_cols = {
        name: value.cast(TEXT)
        for name, (value, _) in source_cols.items()
        if keep_unknown and name not in known_cols
    }
    return df.select(
        [value.alias(name) for name, value in (known_cols | unknown_cols).items()]
    )


def read_listed_quotes(
    footers: DataFrame, keep_unknown: bool = False, skip_damage: bool = False
) -> DataFrame:
    """Read the files in a materialized footer table with a ``file_no``, casting as in ``read_drifting_quotes``.

    With ``skip_damage``, a corrupt file contributes only the rows before the corruption, if any.
    """
    spark = footers.sparkSession
    schema_groups = group_paths_by_schema(footers)
    scans = []
    symbol_cols = {"folder_symbol": folder_symbol(), "name_symbol": name_symbol()}
    file_metadata = footers.select("path", "file_no").withColumns(symbol_cols)
    n_files = sum(len(paths) for _, paths in schema_groups)
    for file_schema, paths in schema_groups:
        try:
            raw_df = _read_positional_columns(
                spark, file_schema.names, paths, skip_damage
            )
        except ValueError:
            if not skip_damage:
                raise
        else:
            scans.append(
                _cast_quote_columns(
                    join_file_metadata(raw_df, file_metadata, n_files),
                    file_schema,
                    keep_unknown,
                )
            )
    return union_batches(
        scans
        or [
            create_local_dataframe(
                spark, [], columns(TYPED_COLUMNS, file_no=LONG, row_no=LONG)
            )
        ]
    )


def read_drifting_quotes(
    spark: SparkSession, patterns: str | Sequence[str], keep_unknown: bool = False
) -> DataFrame:
    """Read the Parquet files at or under ``patterns`` into one typed quotes DataFrame, tolerating schema drift.

    Unlike ``read_quotes``, this is lenient: column names match case-insensitively and the first match is used. Missing
    columns and values that cannot be cast exactly become null. A symbol in a folder or file name overrides the symbol
    column. ``file_no`` numbers the files by modification time and path, and is combined with ``row_no`` to fill in a
    missing ``ingest_seq``. ``batch_no`` numbers the distinct schemas. ``keep_unknown`` keeps extra columns as strings.
    """
    file_set = parquet_files(spark, patterns)
    return read_listed_quotes(
        materialize(read_footers(file_set, with_file_number(file_set.listing()))),
        keep_unknown,
    )
