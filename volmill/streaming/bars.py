"""Streaming jobs that process incoming minute bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volmill import schemas
from volmill.functions.time import millis_to_date, local_millis
from volmill.operators.activity import MAX_PAUSE_MS, activity_runs, merge_runs
from volmill.operators.bar_lines import (
    dated_files,
    file_layouts,
    listed_bars,
    rejected_lines,
)
from volmill.operators.bars import (
    latest_closes,
    merge_latest_closes,
    minute_closes,
    normalize_bars,
)
from volmill.operators.realized import ANCHORED_MEAN
from volmill.operators.running_vol import RUNNING_VOL, update_running_vol, reached_ms
from volmill.operators.universe import symbol_universe
from volmill.schemas import SYMBOL_DAY
from volmill.sources.scratch import materialize
from volmill.sources.tables import distinct_days
from volmill.sources.warehouse import Warehouse
from volmill.streaming.runner import StreamJob, filter_batch_key_range


class BarStream(StreamJob):
    """Base class for streaming jobs that consume normalized bars."""

    input_schema = schemas.BAR_CLOSES

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return normalize_bars(stream_df).select(
            *SYMBOL_DAY, "epoch_ms", "clock_ms", "close"
        )


class RealizedVol(BarStream):
    """Incrementally updates daily realized volatility. A late bar corrects the day of its event time.

    In-order bars update their day's running sums. Closes are reread only for symbols with late bars.
    """

    name = "realized_vol"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.closes = self._batch_table(
            "closes", schemas.MINUTE_CLOSES, "trade_date", "symbol"
        )
        self.daily = self._result_table("daily", RUNNING_VOL, "trade_date", "symbol")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        days = distinct_days(
            batch.where(ANCHORED_MEAN.session.contains()), "trade_date"
        )
        existing_closes = self.closes.begin(batch_id, days)
        key_cols = list(SYMBOL_DAY)
        closes = self.closes.add(
            minute_closes(batch, [ANCHORED_MEAN.session]), batch_id, days
        )
        affected_keys = closes.groupBy(key_cols).agg(F.min("clock_ms").alias("from_ms"))
        daily_table = self.daily.for_keys_of(closes)
        # A replayed batch's bars are already in the running sums, so they are treated as late and not double-counted.
        state = daily_table.read(days).join(affected_keys, key_cols)
        is_in_order = (reached_ms() < F.col("from_ms")).eqNullSafe(True)
        if not (late_keys := state.where(~is_in_order)).isEmpty():
            closes = closes.unionByName(
                filter_batch_key_range(existing_closes, late_keys, "symbol").join(
                    late_keys, key_cols, "left_semi"
                )
            )
        daily_table.upsert(
            update_running_vol(state.where(is_in_order), closes),
            affected_keys.select(key_cols),
            days,
        )

    def result(self) -> DataFrame:
        return self.daily.read().select(*schemas.REALIZED_VOL.names)


class BucketCloses(BarStream):
    """Maintains the latest close and bar count for each five-minute clock bucket."""

    name = "bucket_closes"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.buckets = self._result_table(
            "buckets", schemas.BUCKET_CLOSES, "trade_date", "symbol"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def merge_batch(existing: DataFrame) -> DataFrame:
            return merge_latest_closes(existing.unionByName(latest_closes(batch)))

        self.buckets.for_keys_of(batch).revise(
            distinct_days(batch, "trade_date"), merge_batch, batch_id
        )

    def result(self) -> DataFrame:
        return self.buckets.read().drop("trade_date")


def _local_day(epoch_ms: str) -> Column:
    return millis_to_date(local_millis(epoch_ms))


class ActivityRuns(BarStream):
    """Sessionizes each symbol's bars into runs of continuous activity. A late bar can merge two existing runs.

    Runs are partitioned by end date. A batch rewrites the days within ``MAX_PAUSE_MS`` of its bars, and later
    days only if they contain a multi-day run that started on or before the batch's last day.
    """

    name = "activity_runs"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.runs = self._result_table(
            "runs", schemas.ACTIVITY_RUNS, "end_date", "symbol"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        gap_bounds = batch.selectExpr(
            f"explode(array(epoch_ms - {MAX_PAUSE_MS}, epoch_ms + {MAX_PAUSE_MS})) AS instant"
        )
        days = distinct_days(gap_bounds.withColumn("day", _local_day("instant")), "day")
        if not days:
            return
        runs_table = self.runs.for_keys_of(batch)
        later_runs = runs_table.read_periods(
            day for day in runs_table.periods() - set(days) if day > min(days)
        )
        start_date = _local_day("first_ms")
        days += distinct_days(
            later_runs.where(
                (start_date < F.col("end_date")) & (start_date <= max(days))
            ),
            "end_date",
        )
        runs_table.revise(
            days,
            lambda existing: merge_runs(existing.unionByName(activity_runs(batch))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.runs.read().drop("end_date")


class BarIngest(StreamJob):
    """Ingests bars for the listed tickers from a stream of vendor file lines into daily partitions.

    The file ``listing``, the ticker list and the trading ``days`` are resolved once, when the job is created.
    """

    name = "bar_ingest"
    input_schema = schemas.BAR_FILE_LINES

    def __init__(
        self,
        warehouse: Warehouse,
        listing: DataFrame,
        tickers: DataFrame,
        days: DataFrame,
    ):
        super().__init__(warehouse)
        self.layouts = materialize(file_layouts(dated_files(listing, days)))
        self.universe = materialize(symbol_universe(tickers, "bars"))
        self.bars = self._batch_table("bars", schemas.LANDED_BARS, "file_date")
        self.rejected = self._batch_table(
            "rejected_lines", schemas.REJECTED_LINES, "file_date"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        days = distinct_days(
            self.layouts.join(batch.select("object_key").distinct(), "object_key"),
            "file_date",
        )
        self.bars.begin(batch_id, days)
        self.bars.add(listed_bars(batch, self.layouts, self.universe), batch_id, days)
        self.rejected.begin(batch_id, days)
        self.rejected.add(rejected_lines(batch, self.layouts), batch_id, days)

    def result(self) -> DataFrame:
        return self.bars.read().drop("batch_id")
