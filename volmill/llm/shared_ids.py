"""Separate out rows with duplicate ids, so that a heavily skewed id cannot overload a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.llm.columns import id_or_max
from volmill.sources.scratch import materialize


def split_by_shared_id(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique ``doc_id`` and those with a duplicate one. Null ids are treated as equal.

    Only ids are read and counted. The caller can then aggregate the duplicates without shuffling the unique rows.
    """
    id_counts = df.groupBy(id_or_max().alias("shared_id")).count()
    duplicate_ids = materialize(id_counts.where("count > 1").select("shared_id"))
    if duplicate_ids.isEmpty():
        return df, df.where(F.lit(False))
    join_condition = id_or_max() == F.col("shared_id")
    return df.join(duplicate_ids, join_condition, "left_anti"), df.join(
        duplicate_ids, join_condition, "left_semi"
    )
