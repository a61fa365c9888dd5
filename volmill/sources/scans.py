"""Readers for externally produced files, which may have schema drift or be corrupt."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DatetimeType,
    DecimalType,
    StructField,
    StructType,
)

from volmill import schemas
from volmill.functions.time import millis_to_date, int_div
from volmill.operators.bars import long_names
from volmill.operators.dedup import union_by_name
from volmill.session import batched_listing
from volmill.sources import files
from volmill.sources.file_sets import (
    FileSet,
    file_path,
    with_file_number,
    join_file_metadata,
)
from volmill.sources.footers import group_paths_by_schema, read_footers
from volmill.sources.quote_paths import (
    folder_symbol,
    name_symbol,
    ingest_seq_from_position,
)
from volmill.sources.scratch import materialize
from volmill.sources.tables import PAGE_CHECKSUM_OPTIONS
from volmill.sources.values import create_local_dataframe

# Error conditions Spark raises when a valid Parquet file has an unsupported schema.
SCHEMA_ERROR_CONDITIONS = ("PARQUET_", "COLUMN_ALREADY_EXISTS")


def matching_inputs(spark: SparkSession, patterns: str | Sequence[str]) -> list[str]:
    """Return the non-hidden files and folders matching the glob patterns, or raise FileNotFoundError."""
    patterns = [patterns] if isinstance(patterns, str) else patterns
    matches = {
        path for pattern in patterns for path in files.glob_paths(spark, pattern)
    }
    if not (
        visible_paths := sorted(
            path for path in matches if not files.base_name(path).startswith(("_", "."))
        )
    ):
        raise FileNotFoundError(f"No input matches {', '.join(patterns)}")
    return visible_paths


def parquet_files(spark: SparkSession, patterns: str | Sequence[str]) -> FileSet:
    """Recursively find the ``*.parquet`` files in the matching inputs, or raise FileNotFoundError."""
    paths = matching_inputs(spark, patterns)
    if not (
        file_set := FileSet(spark, [files.literal(path) for path in paths], "*.parquet")
    ):
        raise FileNotFoundError(f"There is no Parquet file in {', '.join(paths)}")
    return file_set


def _find_spark_error(error: Exception, condition: str):
    """Return the first exception in the cause chain of ``error`` with the given Spark error condition, or None."""
    cause = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    while cause is not None:
        if (cause.getMessage() or "").startswith(f"[{condition}"):
            return cause
        cause = cause.getCause()
    return None


def _read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    reader = spark.read.options(
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
        mergeSchema=True,
        **PAGE_CHECKSUM_OPTIONS,
    )
    with batched_listing(spark):
        return reader.load([files.literal(path) for path in paths], "parquet", schema)


def infer_spark_schema(spark: SparkSession, path: str) -> StructType:
    """Infer one file's Spark schema on an executor. Raise ValueError if Spark does not support the schema."""
    try:
        return spark.read.parquet(files.literal(path), recursiveFileLookup=True).schema
    except (Py4JJavaError, PySparkException) as error:
        if not (
            cause := next(
                filter(
                    None,
                    (
                        _find_spark_error(error, condition)
                        for condition in SCHEMA_ERROR_CONDITIONS
                    ),
                ),
                None,
            )
        ):
            raise
        raise ValueError(f"{path}: {cause.getMessage()}") from None


def read_same_schema_files(
    spark: SparkSession, paths: Sequence[str], ignore_corrupt: bool = False
) -> DataFrame:
    """Read Parquet files known to share a schema. With ``ignore_corrupt``, read a corrupt file up to the error."""
    reader = spark.read.options(
        recursiveFileLookup=True,
        ignoreCorruptFiles=ignore_corrupt,
        **PAGE_CHECKSUM_OPTIONS,
    )
    with batched_listing(spark):
        return reader.schema(infer_spark_schema(spark, paths[0])).parquet(
            *map(files.literal, paths)
        )


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns by case-insensitive name. Only ``optional`` columns may be missing."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    if missing := [
        name
        for name in schema.names
        if name not in source_types and name not in optional
    ]:
        raise ValueError(
            f"The input lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )

    def get_source_column(field: StructField) -> Column:
        if field.name not in source_types:
            return F.lit(None)
        if (source_types[field.name], field.dataType) == (schemas.LONG, schemas.DATE):
            # Spark reads the nanosecond timestamps written by pandas as longs.
            return millis_to_date(int_div(field.name, 10**6))
        return F.col(field.name)

    return df.select(
        [
            get_source_column(field).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _sentinel_value_sql(dtype: DataType) -> str:
    sentinel = (
        "1601-01-02"
        if isinstance(dtype, DatetimeType)
        else "0" if isinstance(dtype, DecimalType) else "-127"
    )
    return f"try_cast('{sentinel}' AS {dtype.simpleString()})"


def _may_have_missing_columns(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    required: Iterable[Collection[str]],
) -> bool:
    """Check whether any file may be missing a ``required`` column under all of its accepted names.

    A merged schema fills missing columns with nulls, so this check sets a sentinel default instead and filters for
    it on the executors. Parquet footer statistics let them skip nearly every valid file.
    """
    sentinels = {
        field.name: _sentinel_value_sql(field.dataType)
        for field in schema
        if isinstance(field.dataType, AtomicType)
    }
    fields = [
        StructField(
            name, schema[name].dataType, True, {"EXISTS_DEFAULT": sentinels[name]}
        )
        for name in sentinels
    ]
    predicates = [
        " AND ".join(
            f"`{name}` = {sentinels[name]}"
            for name in sentinels
            if name.lower() in names
        )
        for names in required
    ]
    matches = _read_parquet(spark, paths, StructType(fields)).where(
        " OR ".join(filter(None, predicates)) or "false"
    )
    return matches.count() > 0


def scan_parquet(
    spark: SparkSession,
    patterns: str | Sequence[str],
    schema: StructType,
    optional: Collection[str] = (),
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recursively read all ``*.parquet`` files in the matching inputs into one DataFrame with the given schema.

    Files with conflicting column types are grouped by schema, passed through ``prepare`` and cast. Raises an error
    if there are no files, or if a non-empty file is missing a column that is not ``optional``. A column may be
    stored under its own name or under its entry in ``aliases``, which ``prepare`` must resolve.
    """

    def prepare_and_cast(df: DataFrame, source_path: str) -> DataFrame:
        try:
            return conform_to_schema(prepare(df), schema, optional)
        except ValueError as error:
            raise ValueError(f"{source_path}: {error}") from None

    def read_schema_groups() -> DataFrame:
        file_set = parquet_files(spark, patterns)
        groups = group_paths_by_schema(
            read_footers(file_set, file_set.listing()).where("NOT n_rows <=> 0")
        )
        scans = [
            prepare_and_cast(read_same_schema_files(spark, group_paths), group_paths[0])
            for _, group_paths in groups
        ]
        return union_by_name(scans or [create_local_dataframe(spark, [], schema)])

    paths = matching_inputs(spark, patterns)
    try:
        merged_df = _read_parquet(spark, paths)
    except (Py4JJavaError, PySparkException) as error:
        if not (
            _find_spark_error(error, "CANNOT_MERGE_SCHEMAS")
            or _find_spark_error(error, "UNABLE_TO_INFER_SCHEMA")
        ):
            raise
        return read_schema_groups()

    conformed_df = prepare_and_cast(merged_df, paths[0])
    required = [
        {name, (aliases or {}).get(name, name)}
        for name in schema.names
        if name not in optional
    ]
    needs_validation = len(merged_df.inputFiles()) > 1 and _may_have_missing_columns(
        spark, paths, merged_df.schema, required
    )
    return read_schema_groups() if needs_validation else conformed_df


def read_quotes(spark: SparkSession, patterns: str | Sequence[str]) -> DataFrame:
    """Read raw option quotes, filling missing symbols from the ``symbol=...`` folder or else the file name.

    Quotes without an ``ingest_seq`` are sequenced after all quotes that have one, ordered by file modification time,
    file name and row position.
    """

    def with_source_position(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"path": file_path(), "row_no": F.col("_metadata.row_index") + 1}
        )

    schema = schemas.columns(schemas.QUOTES, path=schemas.TEXT, row_no=schemas.LONG)
    quotes = scan_parquet(
        spark,
        patterns,
        schema,
        ("ingest_seq", "symbol", "option_symbol", "path", "row_no"),
        with_source_position,
    )
    file_set = parquet_files(spark, patterns)
    path_symbol = F.coalesce(folder_symbol(), name_symbol()).alias("filed_as")
    if len(file_set) == 1:
        enriched_quotes = quotes.select("*", F.lit(1).alias("file_no"), path_symbol)
    else:
        file_metadata = materialize(
            with_file_number(file_set.listing()).select("path", "file_no", path_symbol)
        )
        enriched_quotes = join_file_metadata(quotes, file_metadata, len(file_set))
    fill_exprs = {
        "ingest_seq": F.coalesce("ingest_seq", ingest_seq_from_position()),
        "symbol": F.coalesce("symbol", "filed_as"),
    }
    return enriched_quotes.withColumns(fill_exprs).select(*schemas.QUOTES.names)


def read_bar_closes(spark: SparkSession, patterns: str | Sequence[str]) -> DataFrame:
    """Read the ticker, time and close of landed minute bars, accepting long or short column names."""
    return scan_parquet(
        spark,
        patterns,
        schemas.BAR_CLOSES,
        prepare=long_names,
        aliases=schemas.SHORT_BAR_NAMES,
    )


def read_reference_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a ticker or holiday list from Parquet or from a CSV file with a header. CSV columns are read as strings."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    csv_options = {"multiLine": True, "escape": '"'}
    # Spark renames header columns that differ only in case, so take the names directly from the first row.
    names = [name or "" for name in spark.read.csv(path, **csv_options).first() or ()]
    return spark.read.csv(path, header=True, **csv_options).toDF(*names)
