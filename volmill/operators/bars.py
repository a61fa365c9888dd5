"""Convert minute bars to exchange-local time and resample them into longer buckets."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volmill.functions.numeric import finite_or_null, is_positive, log_return
from volmill.functions.text import extract_file_date
from volmill.functions.time import (
    ANCHORED_SESSION,
    CLOCK_SESSION_WITH_CLOSE,
    DAY_MS,
    EXCHANGE_ZONE,
    MINUTE_MS,
    REGULAR_HOURS,
    Session,
    bucket_start,
    millis_to_date,
    epoch_millis,
    local_millis,
    to_local_timestamp,
)
from volmill.schemas import MINUTE_CLOSES, SHORT_BAR_NAMES, SYMBOL_DAY

# Bucket lengths in minutes.
SAMPLING_INTERVALS = (1, 5, 15, 30)
RESAMPLING_INTERVALS = (5, 15, 30, 390)
# A normal symbol-day has a few hundred bars. Above this threshold it is pre-aggregated before going to a single task.
HOT_DAY_BARS = 100_000


def long_names(bars: DataFrame) -> DataFrame:
    """Rename short-layout columns, such as ``t`` and ``c``, to their long names."""
    input_cols = set(bars.columns)
    for name, short in SHORT_BAR_NAMES.items():
        if short in input_cols:
            value = F.coalesce(name, short) if name in input_cols else F.col(short)
            bars = bars.withColumn(name, value).drop(short)
    return bars


def normalize_bars(
    bars: DataFrame, unit: str | None = None, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Add ``symbol``, ``epoch_ms`` and the local ``ts_ny``, ``trade_date`` and ``clock_ms`` to raw bars.

    Bars without a ticker or a plausible timestamp are dropped, and non-finite closes become null. The
    epoch unit is inferred per row unless ``unit`` is given.
    """
    local_ms = local_millis("epoch_ms", zone)
    return (
        long_names(bars)
        .withColumn("epoch_ms", epoch_millis("window_start", unit))
        .where("ticker IS NOT NULL AND epoch_ms IS NOT NULL")
        .withColumns(
            {
                "symbol": F.upper("ticker"),
                "close": finite_or_null(F.col("close").cast("double")),
                "trade_date": millis_to_date(local_ms),
                "clock_ms": (local_ms % DAY_MS).cast("int"),
            }
        )
        .withColumn("ts_ny", to_local_timestamp("trade_date", "clock_ms"))
    )


def flag_late_bars(bars: DataFrame) -> DataFrame:
    """Add ``is_late`` to normalized bars: true if ``source_file`` is undated or dated after the trade date."""
    on_time = extract_file_date("source_file") <= F.col("trade_date")
    return bars.withColumn("is_late", ~on_time.eqNullSafe(True))


def _filter_to_sessions(bars: DataFrame, sessions: Sequence[Session]) -> DataFrame:
    return bars.where(
        Session(
            min(s.start_ms for s in sessions), max(s.end_ms for s in sessions)
        ).contains()
    )


def minute_closes(
    bars: DataFrame, sessions: Sequence[Session], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the last ``clock_ms`` and close per symbol and session minute. Ties use the highest close, nulls last.

    Minutes are split at session boundaries. Regardless of input size, this reduces a symbol-day to a few hundred
    rows per combination of ``extra_keys``, with partial aggregation before the shuffle.
    """
    _, *bounds, _ = sorted(
        {bound for s in sessions for bound in (s.start_ms, s.end_ms + 1)}
    )
    offsets = {-s.anchor_ms % MINUTE_MS for s in sessions}
    terms = [f"(clock_ms + {offset}) div {MINUTE_MS}" for offset in offsets] + [
        f"int(clock_ms >= {b})" for b in bounds
    ]
    minutes = _filter_to_sessions(bars, sessions).withColumn(
        "minute", F.expr(" + ".join(terms))
    )
    # max(struct) uses a sort-based aggregate. A leading hash key resolves nearly every comparison on the first column.
    grouped = minutes.groupBy(
        F.xxhash64("minute", *SYMBOL_DAY), "minute", *SYMBOL_DAY, *extra_keys
    )
    return grouped.agg(F.max(F.struct("clock_ms", "close")).alias("last")).select(
        *SYMBOL_DAY, "last.*", *extra_keys
    )


def repartition_session_closes(
    bars: DataFrame,
    sessions: Sequence[Session],
    extra_keys: Sequence[str] = (),
    n_partitions: int | None = None,
) -> DataFrame:
    """Repartition the sessions' closes by symbol and day, using a single full-size shuffle.

    A count first detects hot symbol-days, and only those are pre-aggregated to minutes. It collects at most as many
    keys as there are partitions, largest first, since any remaining key has fewer bars than an average partition.
    """
    ticks = _filter_to_sessions(bars, sessions).select(
        *MINUTE_CLOSES.names, *extra_keys
    )
    key = F.xxhash64(*SYMBOL_DAY)
    limit = n_partitions or int(
        bars.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_counts = ticks.groupBy(key).count().where(F.col("count") > HOT_DAY_BARS)
    if hot_keys := [row[0] for row in hot_counts.orderBy(F.desc("count")).take(limit)]:
        ticks = ticks.where(~key.isin(hot_keys)).union(
            minute_closes(ticks.where(key.isin(hot_keys)), sessions, extra_keys)
        )
    return (
        ticks.repartition(n_partitions, *SYMBOL_DAY)
        if n_partitions
        else ticks.repartition(*SYMBOL_DAY)
    )


def closing_bars(
    closes: DataFrame,
    sessions: Sequence[Session] = (ANCHORED_SESSION,),
    intervals: Sequence[int] = SAMPLING_INTERVALS,
) -> DataFrame:
    """Return the ``clock_ms`` and ``close_k`` of each bucket's last bar, for every session and interval ``k``.

    ``session_no`` is the session's index in ``sessions``. A bar closes a bucket when the next bar falls outside it,
    so one sorted pass per symbol-day covers all sessions and intervals. Each symbol-day must be bounded in size.
    Input already partitioned or bucketed by symbol-day needs no shuffle, here or in downstream steps on that key.
    """
    if not intervals or min(intervals) < 1:
        raise ValueError("Sampling needs intervals of at least one minute")
    bucket_specs = ", ".join(
        f"struct({session_no} AS session_no, {k:d} AS k, {session.start_ms} AS start_ms,"
        f" {session.end_ms} AS end_ms, {session.anchor_ms} AS anchor_ms)"
        for session_no, session in enumerate(sessions)
        for k in sorted(set(intervals))
    )
    next_ms = F.lead("clock_ms", default=DAY_MS).over(
        Window.partitionBy(*SYMBOL_DAY).orderBy("clock_ms", "close")
    )
    return (
        closes.select(*MINUTE_CLOSES.names, next_ms.alias("next_ms"))
        .selectExpr("*", f"inline(array({bucket_specs}))")
        .withColumn(
            "bucket_ms", bucket_start("clock_ms", F.col("k"), F.col("anchor_ms"))
        )
        .where("clock_ms BETWEEN start_ms AND end_ms")
        .where(f"next_ms > end_ms OR next_ms >= bucket_ms + k * {MINUTE_MS}")
        .select(
            *SYMBOL_DAY,
            "session_no",
            "k",
            "bucket_ms",
            "clock_ms",
            F.col("close").alias("close_k"),
        )
    )


def bucket_closes(
    bars: DataFrame,
    sessions: Sequence[Session] = (ANCHORED_SESSION,),
    intervals: Sequence[int] = SAMPLING_INTERVALS,
) -> DataFrame:
    """Compute ``closing_bars`` for normalized bars of any size and partitioning."""
    return closing_bars(repartition_session_closes(bars, sessions), sessions, intervals)


def log_returns(closes: DataFrame) -> DataFrame:
    """Add each bucket's local start ``t_bucket`` and its log return ``r`` since the day's previous observed bucket.

    ``adjacent`` is true if the two buckets are consecutive, so the return spans no gap.
    """
    window = Window.partitionBy(*SYMBOL_DAY, "session_no", "k").orderBy("bucket_ms")
    return closes.withColumns(
        {
            "r": log_return("close_k", F.lag("close_k").over(window)),
            "adjacent": F.col("bucket_ms") - F.lag("bucket_ms").over(window)
            == F.col("k") * MINUTE_MS,
        }
    ).withColumn("t_bucket", to_local_timestamp("trade_date", "bucket_ms"))


def bucket_returns(
    bars: DataFrame,
    intervals: Sequence[int] = SAMPLING_INTERVALS,
    session: Session = ANCHORED_SESSION,
) -> DataFrame:
    """Compute bucket closes and their log returns from normalized bars within one session."""
    return log_returns(bucket_closes(bars, [session], intervals))


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return the session's last positive one-minute ``close`` for each symbol and day."""
    positive_closes = bucket_closes(bars, intervals=[1]).where("close_k > 0")
    return positive_closes.groupBy(*SYMBOL_DAY).agg(
        F.max_by("close_k", "bucket_ms").alias("close")
    )


def latest_closes(
    bars: DataFrame, minutes: int = 5, session: Session = CLOCK_SESSION_WITH_CLOSE
) -> DataFrame:
    """Return each bucket's latest timestamp, latest close and bar count as a mergeable partial aggregate."""
    start_ms = bucket_start("clock_ms", minutes, session.anchor_ms)
    return merge_latest_closes(
        bars.where(session.contains()).select(
            *SYMBOL_DAY,
            to_local_timestamp("trade_date", start_ms).alias("t_bucket"),
            F.col("epoch_ms").alias("last_epoch_ms"),
            F.col("close").alias("close_k"),
            F.lit(1).alias("n_bars"),
        )
    )


def merge_latest_closes(partials: DataFrame) -> DataFrame:
    """Merge partial ``latest_closes`` results computed over disjoint sets of bars."""
    merged = partials.groupBy("t_bucket", *SYMBOL_DAY).agg(
        F.max(F.struct("last_epoch_ms", "close_k")).alias("latest"),
        F.sum("n_bars").alias("n_bars"),
    )
    return merged.select(*SYMBOL_DAY, "t_bucket", "latest.*", "n_bars")


def _roll_up_bars(bars: DataFrame, session: Session) -> DataFrame:
    """Aggregate bars into ``k``-minute OHLCV bars, with ``clock_ms`` set to the bucket start."""
    start_ms = bucket_start("clock_ms", F.col("k"), session.anchor_ms)
    buckets = bars.groupBy(*SYMBOL_DAY, "k", start_ms.alias("bucket_ms")).agg(
        F.min_by("open", "clock_ms").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "clock_ms").alias("close"),
        F.sum(F.coalesce("volume", F.lit(0))).alias("volume"),
        F.sum("n_bars").alias("n_bars"),
    )
    return buckets.withColumnRenamed("bucket_ms", "clock_ms")


def resample_bars(
    bars: DataFrame,
    intervals: Sequence[int] = RESAMPLING_INTERVALS,
    session: Session = REGULAR_HOURS,
) -> DataFrame:
    """Resample valid normalized bars to longer intervals.

    Bars with the same timestamp are deduplicated, keeping the greatest by close, open, high, low and volume.
    """
    price_cols = ("close", "open", "high", "low")
    valid_bars = bars.where(session.contains() & (F.col("low") <= F.col("high")))
    for price_col in price_cols:
        valid_bars = valid_bars.where(is_positive(price_col))
    deduped = valid_bars.groupBy("clock_ms", *SYMBOL_DAY).agg(
        F.max(F.struct(*price_cols, "volume")).alias("bar")
    )
    flattened = deduped.selectExpr(
        *SYMBOL_DAY,
        "clock_ms",
        "bar.*",
        "1L AS n_bars",
        f"{math.gcd(*intervals):d} AS k",
    )
    # Pre-aggregate to the GCD of the intervals: all of them build on it, and a symbol-day then fits in one task.
    base_bars = _roll_up_bars(flattened, session).repartition(*SYMBOL_DAY)
    buckets = _roll_up_bars(
        base_bars.withColumn("k", F.explode(F.lit(sorted(set(intervals))))), session
    )
    t_bucket = to_local_timestamp("trade_date", "clock_ms").alias("t_bucket")
    return buckets.select(
        "symbol", "k", t_bucket, "open", "high", "low", "close", "volume", "n_bars"
    )
