"""Incrementally compute and store realized volatility including overnight returns, without rereading earlier bars.

Two small state tables summarize the history: per-session sums and each symbol's latest close.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.operators.dedup import union_by_name
from volmill.operators.realized import (
    VarianceProfile,
    daily_statistics,
    with_overnight_return,
)
from volmill.schemas import LAST_CLOSES, SESSION_SUMS
from volmill.sources import files
from volmill.sources.scratch import ScratchSpace
from volmill.sources.tables import distinct_days, read_table, write_table
from volmill.sources.warehouse import Warehouse


def _latest_closes(closes: DataFrame) -> DataFrame:
    latest_close = F.max(F.struct("trade_date", "last_close")).alias("last")
    return closes.groupBy("symbol").agg(latest_close).select("symbol", "last.*")


class OvernightTables:
    """The results table of a variance profile and the state it persists between runs."""

    def __init__(self, warehouse: Warehouse, profile: VarianceProfile):
        self.spark = warehouse.spark
        self.profile = profile
        self._folder = warehouse.path("carried", profile.name)
        self.results = warehouse.realized_vol(profile.name)
        self.sums = warehouse.by_day(
            f"carried/{profile.name}/session_sums",
            SESSION_SUMS,
            "trade_date",
            ["symbol"],
        )
        self._as_of_note = f"{self._folder}/last_closes/{files.FINISHED_MARKER}"

    def finished_days(self) -> set[date]:
        """Return the fully processed days, whose bars are no longer needed."""
        return self.results.periods(holding="*.parquet") & self.sums.periods()

    def last_closes(self, before: date = date.max) -> DataFrame:
        """Return each symbol's ``last_close`` and its ``trade_date`` before a given date, with unbounded lookback.

        A date after all stored days needs only the last-closes state table. An earlier date scans the session sums.
        """
        marker_text = files.exists(self.spark, self._as_of_note) and files.read_text(
            self.spark, self._as_of_note
        )
        as_of, state_dfs = date.min, []
        if marker_text and date.fromisoformat(marker_text) < before:
            as_of = date.fromisoformat(marker_text)
            state_dfs.append(
                read_table(self.spark, self._folder, "last_closes", LAST_CLOSES)
            )
        return _latest_closes(
            union_by_name(
                [
                    *state_dfs,
                    self.sums.read(
                        day for day in self.sums.periods() if as_of < day < before
                    ),
                ]
            )
        )

    def _carry_from(self, start: date, scratch: ScratchSpace) -> DataFrame:
        """Refresh the last closes after sums changed from ``start`` onward. Return those sums plus the prior closes."""
        days = [day for day in self.sums.periods() if day >= start]
        series = union_by_name(
            [self.sums.read(days), scratch.table(self.last_closes(start))]
        )
        write_table(_latest_closes(series), self._folder, "last_closes")
        files.write_text(self.spark, self._as_of_note, max(days).isoformat())
        return series.withColumn("session_no", F.lit(0))

    def add_days(self, sums: DataFrame) -> None:
        """Write whole days from their ``daily_sums``, and recompute later days whose overnight return depends on them.

        Results are written last, so a day with results is complete and an interrupted run can be retried.
        """
        with ScratchSpace(self.spark) as scratch:
            sums = scratch.table(sums)
            if not (days := sorted(distinct_days(sums, "trade_date"))):
                return
            symbols = scratch.table(
                union_by_name([sums, self.sums.read(days)]).select("symbol").distinct()
            )
            self.sums.replace(sums)
            series = self._carry_from(days[0], scratch)
            overnight = with_overnight_return(
                series.join(symbols, "symbol", "left_semi")
            ).where("k IS NOT NULL")
            spans = (
                overnight.groupBy("trade_date")
                .agg(F.min(F.coalesce("previous_date", F.lit(days[0]))))
                .collect()
            )
            stale_days = [
                day
                for day, span_start in spans
                if bisect_left(days, span_start) < bisect_right(days, day)
            ]
            self.results.replace(
                daily_statistics(series, self.profile).where(
                    F.col("trade_date").isin(stale_days)
                )
            )

    def amend(self, sums: DataFrame, scope: DataFrame, days: Collection[date]) -> None:
        """Upsert corrected sums for the symbols and days in ``scope``, so that later days use the corrected values."""
        if stored_days := sorted(self.sums.periods() & set(days)):
            self.sums.upsert(
                sums.where(F.col("trade_date").isin(stored_days)).select(
                    *SESSION_SUMS.names
                ),
                scope,
                stored_days,
            )
            with ScratchSpace(self.spark) as scratch:
                self._carry_from(stored_days[0], scratch)
