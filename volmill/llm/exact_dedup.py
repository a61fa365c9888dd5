"""Exact deduplication that avoids skew by keeping very frequent texts out of the shuffle.

A Misra-Gries sketch finds candidate heavy-hitter digests. These are counted exactly, and the id to keep for each
confirmed group is broadcast, so its duplicates are resolved map-side. The remaining rows are shuffled by digest
as usual, with no group larger than about ``5 / counters`` of the rows.

Texts are compared byte for byte, with null treated as empty. Each group keeps the row with the largest ``doc_id``,
with null ids ranked last. Identical rows are all counted, but only one is kept. Texts are hashed during the scan,
which for a long text takes a few times its size in memory.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volmill.llm.columns import text_or_empty, unpack_row, wrapped
from volmill.llm.relay import n_partitions
from volmill.sources.scratch import materialize

DEFAULT_COUNTERS = 4096
# With this many counters per shuffle partition, no group that the sketch misses is larger than an average partition.
COUNTERS_PER_PARTITION = 5
MAX_COUNTERS = 1_000_000
MIN_HEAVY_HITTER_COUNT = 16
SUMMARIES_PER_MERGE = 512


def _hash_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        *extra_cols, "doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256")
    )


def _frequent_keys(digests: DataFrame, counters: int, min_copies: int) -> DataFrame:
    """Return up to ``counters`` hashed digests with an estimated count of at least ``min_copies``.

    Spark's ``approx_top_k`` aggregates use a mergeable Misra-Gries sketch (Anderson et al., "A High-Performance
    Algorithm for Identifying Frequent Items in Data Streams", 2017): when the sketch is full, all counters are
    decremented and those at zero are evicted. Each task builds one sketch, and these are merged in two stages.
    """
    sketches = digests.groupBy(
        F.floor(F.spark_partition_id() / SUMMARIES_PER_MERGE)
    ).agg(
        F.expr(f"approx_top_k_accumulate(xxhash64(text_sha256), {counters}) AS summary")
    )
    # Group by a constant: on empty input, a global aggregate would try to merge zero sketches and fail.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(summary, {counters}) AS summary")
    )
    estimates = merged.selectExpr(f"inline(approx_top_k_estimate(summary, {counters}))")
    return estimates.where(F.col("count") >= min_copies).select("item")


def heavy_hitters(
    digests: DataFrame,
    counters: int | None = None,
    min_copies: int = MIN_HEAVY_HITTER_COUNT,
    order_col: str = "doc_id",
) -> DataFrame:
    """Return up to ``counters`` frequent digests with their exact count (``heavy_size``) and max ``order_col`` (``winner``).

    By default, ``counters`` scales with the number of shuffle partitions, up to Spark's sketch size limit.
    """
    counters = counters or min(
        max(DEFAULT_COUNTERS, COUNTERS_PER_PARTITION * n_partitions(digests)),
        MAX_COUNTERS,
    )
    candidates = F.broadcast(_frequent_keys(digests, counters, min_copies))
    return (
        digests.join(
            candidates, F.xxhash64("text_sha256") == F.col("item"), "left_semi"
        )
        .groupBy("text_sha256")
        .agg(F.max(order_col).alias("winner"), F.count("*").alias("heavy_size"))
        .where(F.col("heavy_size") >= min_copies)
    )


def _split(
    rows: DataFrame, hot_keys: DataFrame, order_col: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into redundant duplicates of heavy hitters and all remaining rows, using a broadcast join."""
    joined = rows.join(F.broadcast(materialize(hot_keys)), "text_sha256", "left")
    is_duplicate = F.expr(f"heavy_size IS NOT NULL AND NOT {order_col} <=> winner")
    return joined.where(is_duplicate), joined.where(~is_duplicate)


def _id_desc_window() -> WindowSpec:
    return Window.partitionBy("text_sha256").orderBy(F.desc_nulls_last("doc_id"))


def mark_exact_duplicates(
    docs: DataFrame,
    counters: int | None = None,
    min_copies: int = MIN_HEAVY_HITTER_COUNT,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are read once and never shuffled. A materialized row id breaks ties, so only one row of a frequent text
    reaches the shuffle even if all its rows have the same or a null ``doc_id``.
    """
    numbered = materialize(
        _hash_texts(docs, F.monotonically_increasing_id().alias("serial"))
    )
    digests = numbered.withColumn("merit", F.struct("doc_id", "serial"))
    duplicates, remaining = _split(
        digests, heavy_hitters(digests, counters, min_copies, "merit"), "merit"
    )
    group_window = _id_desc_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled = remaining.select(
        "doc_id",
        F.max("doc_id").over(group_window).alias("keep_id"),
        F.coalesce("heavy_size", F.count("*").over(group_window)).alias("group_size"),
        (F.row_number().over(_id_desc_window()) == 1).alias("kept"),
        "text_sha256",
    )
    return shuffled.union(
        duplicates.select(
            "doc_id", "winner.doc_id", "heavy_size", F.lit(False), "text_sha256"
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    counters: int | None = None,
    min_copies: int = MIN_HEAVY_HITTER_COUNT,
) -> DataFrame:
    """Deduplicate documents by text, keeping all columns. Duplicates of frequent texts are dropped before the shuffle."""
    hot_keys = heavy_hitters(materialize(_hash_texts(docs)), counters, min_copies)
    _, remaining = _split(_hash_texts(docs, wrapped()), hot_keys)
    return unpack_row(
        remaining.withColumn("rank", F.row_number().over(_id_desc_window())).where(
            "rank = 1"
        )
    )
