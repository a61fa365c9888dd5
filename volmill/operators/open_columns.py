"""Helpers for rows with a dynamic schema.

Dynamic columns are stored in a ``fields`` map from each lowercased name to its ``text`` and, if numeric, its ``number``.
Entries are accessed like nested columns, e.g. ``fields.vw.number``, and adding entries does not change the schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volmill.functions import exactly
from volmill.functions.numeric import parse_double


def pack_extra_columns(df: DataFrame, known_cols: Sequence[str]) -> DataFrame:
    """Select ``known_cols`` and pack any extra columns into an ``others`` struct to avoid name conflicts in operators."""
    extra_cols = [
        exactly(name) for name in df.columns if name.lower() not in known_cols
    ]
    return (
        df.select(*known_cols, F.struct(extra_cols).alias("others"))
        if extra_cols
        else df.select(*known_cols)
    )


def unpack_extra_columns(df: DataFrame) -> DataFrame:
    """Flatten the ``others`` struct back into top-level columns."""
    return df.select(
        *(f"{name}.*" if name == "others" else name for name in df.columns)
    )


def field_map(names: Column, values: Column) -> Column:
    """Build a map from two arrays, keeping the first value for duplicate names.

    Both arrays are referenced more than once, so they should be cheap to evaluate.
    """
    unique_names = F.array_distinct(names)
    first_values = F.transform(
        unique_names,
        lambda name: F.get(values, F.array_position(names, name).cast("int") - 1),
    )
    return F.when(
        F.size(unique_names) == F.size(names), F.map_from_arrays(names, values)
    ).otherwise(F.map_from_arrays(unique_names, first_values))


def with_line_fields(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` that conforms to its ``header_line`` into ``fields``. Empty cells have null text."""

    def parse_cell(cell: Column) -> Column:
        return F.struct(
            F.nullif(cell, F.lit("")).alias("text"), parse_double(cell).alias("number")
        )

    names = F.split(F.lower("header_line"), ",")
    values = F.transform(F.split("line_text", ","), parse_cell)
    parsed = lines.withColumns({"names": names, "values": values})
    return parsed.withColumn("fields", field_map(F.col("names"), F.col("values"))).drop(
        "names", "values"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each populated column per ``feed_date``: row, non-null and numeric counts, and numeric min and max."""
    daily_counts = df.groupBy(F.col("feed_date").alias("day")).agg(
        F.count("*").alias("n_rows")
    )
    cells = df.selectExpr("feed_date", "explode(fields) AS (column_name, value)").where(
        "value.text IS NOT NULL"
    )
    column_stats = cells.groupBy("feed_date", "column_name").agg(
        F.count("*").alias("n_values"),
        F.count("value.number").alias("n_numbers"),
        F.min("value.number").alias("min_number"),
        F.max("value.number").alias("max_number"),
    )
    profile = column_stats.join(daily_counts, F.expr("feed_date <=> day"))
    return profile.select(
        "feed_date",
        "column_name",
        "n_rows",
        "n_values",
        "n_numbers",
        "min_number",
        "max_number",
    )
