"""Bar coverage, gap and data quality metrics. All ``bars`` arguments must be normalized."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volmill.functions.time import (
    ANCHORED_SESSION,
    MINUTE_MS,
    Session,
    millis_to_date,
    local_millis,
    int_div,
)
from volmill.operators.bars import flag_late_bars, normalize_bars
from volmill.schemas import SYMBOL_DAY

MAX_PAUSE_MS = 15 * MINUTE_MS
WORD_BITS = 64


def session_completeness(
    bars: DataFrame, session: Session = ANCHORED_SESSION
) -> DataFrame:
    """Count the session minutes with a bar per symbol and day, and report the first, the last and the longest gap.

    Minutes are aggregated into a bitmask, so only a few integers per symbol and day are shuffled.
    """
    n_minutes = (session.end_ms - session.start_ms) // MINUTE_MS + 1
    mask_words = [
        F.expr(
            f"bit_or(IF(minute DIV {WORD_BITS} = {word_idx}, shiftleft(1L, minute % {WORD_BITS}), 0L))"
        )
        for word_idx in range((n_minutes - 1) // WORD_BITS + 1)
    ]
    # One character per minute of the session, "1" where it has a bar.
    bit_string = F.concat(
        *(F.rpad(F.reverse(F.bin(word)), WORD_BITS, "0") for word in mask_words)
    )
    daily_stats = (
        bars.where(session.contains())
        .withColumn(
            "minute",
            int_div(F.col("clock_ms") - session.start_ms, MINUTE_MS).cast("int"),
        )
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.count("*").alias("n_bars"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.split(F.substring(bit_string, 1, n_minutes), "1").alias("gaps"),
        )
    )
    return daily_stats.select(
        *SYMBOL_DAY,
        "n_bars",
        (F.size("gaps") - 1).alias("n_minutes"),
        "first_minute",
        "last_minute",
        F.length(F.array_max("gaps")).alias("longest_gap"),
    )


def bar_file_quality(
    raw_bars: DataFrame, session: Session = ANCHORED_SESSION
) -> DataFrame:
    """Report row counts per ``source_file`` showing what realized volatility can use and what it silently drops.

    ``n_placed`` counts rows with a valid timestamp. ``n_late`` and ``n_in_session`` count subsets of those, and
    ``n_bad_closes`` counts in-session rows with a null or non-positive close.
    """
    raw_counts = raw_bars.groupBy("source_file").agg(F.count("*").alias("n_rows"))
    daily_counts = (
        normalize_bars(raw_bars)
        .groupBy("source_file", "trade_date")
        .agg(
            F.count("*").alias("n_placed"),
            F.count_if(session.contains()).alias("n_in_session"),
            F.count_if(
                session.contains() & F.expr("close IS NULL OR close <= 0")
            ).alias("n_bad_closes"),
        )
    )
    count_cols = ["n_placed", "n_late", "n_in_session", "n_bad_closes"]
    normalized_counts = (
        flag_late_bars(daily_counts)
        .withColumn("n_late", F.expr("IF(is_late, n_placed, 0)"))
        .groupBy("source_file")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return raw_counts.join(normalized_counts, "source_file", "left").fillna(
        0, count_cols
    )


def activity_runs(bars: DataFrame, max_gap_ms: int = MAX_PAUSE_MS) -> DataFrame:
    """Sessionize each symbol's bars into maximal runs with at most ``max_gap_ms`` between consecutive bars.

    Bars in the same time bucket of that width always belong to the same run, so they are pre-aggregated by bucket.
    """
    buckets = bars.groupBy("symbol", int_div("epoch_ms", max_gap_ms).alias("slot")).agg(
        F.min("epoch_ms").alias("first_ms"),
        F.max("epoch_ms").alias("last_ms"),
        F.count("*").alias("n_bars"),
    )
    return merge_runs(buckets, max_gap_ms)


def merge_runs(runs: DataFrame, max_gap_ms: int = MAX_PAUSE_MS) -> DataFrame:
    """Merge runs that overlap or are at most ``max_gap_ms`` apart.

    Input runs must not share bars, since their counts are summed. ``end_date`` is the merged run's last local date.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("first_ms", "last_ms")
    max_prev_end_ms = F.max("last_ms").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("after_break", F.col("first_ms") - max_prev_end_ms > max_gap_ms)
        .withColumn("run_no", F.count_if("after_break").over(symbol_window))
        .groupBy("symbol", "run_no")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("n_bars").alias("n_bars"),
        )
        .select(
            "symbol",
            "first_ms",
            "last_ms",
            "n_bars",
            millis_to_date(local_millis("last_ms")).alias("end_date"),
        )
    )
