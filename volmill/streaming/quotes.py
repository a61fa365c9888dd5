"""Streaming jobs that process incoming option quotes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from volmill import schemas
from volmill.functions.time import millis_to_date
from volmill.operators.coverage import load_coverage
from volmill.operators.curves import headers_from_pairs
from volmill.operators.dedup import first_unseen
from volmill.operators.gathering import gather_by_date, gather_curves, source_bytes
from volmill.operators.pairs import first_legs, pair_legs, unseen_legs
from volmill.schemas import CURVE_KEY, QUOTE_KEY
from volmill.session import temporary_setting
from volmill.sources import files
from volmill.sources.scratch import ScratchSpace
from volmill.sources.tables import distinct_days, write_table
from volmill.sources.values import create_local_dataframe
from volmill.sources.warehouse import Warehouse
from volmill.streaming.runner import StreamJob, filter_batch_key_range

MAX_STATE_STORES = 64


def filter_affected_curves(
    existing: DataFrame, batch: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the existing rows whose curve key appears in the batch, using null-safe equality.

    Affected curves are found by intersecting the distinct keys. There are usually few, even in a large batch, so the
    existing rows can be filtered during the scan.
    """
    existing = filter_batch_key_range(existing, batch, "stocks_id")
    if existing.isEmpty():
        return existing.limit(0)
    common_keys = scratch.table(
        existing.select(*CURVE_KEY)
        .distinct()
        .intersect(batch.select(*CURVE_KEY).distinct())
    )
    return existing.join(
        common_keys,
        [existing[name].eqNullSafe(common_keys[name]) for name in CURVE_KEY],
        "left_semi",
    )


class FirstCopies(StreamJob):
    """Deduplicates quotes, keeping the first occurrence. The output table also serves as the deduplication state."""

    name = "first_copies"
    input_schema = schemas.QUOTES

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.quotes = self._batch_table("quotes", schemas.QUOTES, "c_date", "stocks_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        days = distinct_days(batch, "c_date")
        with ScratchSpace(self.spark) as scratch:
            existing_quotes = filter_affected_curves(
                self.quotes.begin(batch_id, days), batch, scratch
            )
            self.quotes.add(
                first_unseen(batch, existing_quotes, QUOTE_KEY, ["ingest_seq"]),
                batch_id,
                days,
            )

    def result(self) -> DataFrame:
        return self.quotes.read().drop("batch_id")


class OptionPairs(StreamJob):
    """Emits each pair once, in the batch where its second leg arrives.

    The first leg to arrive for a strike and side is kept permanently. Later duplicates are dropped, so they can
    neither emit a pair twice nor reinstate one that failed validation.
    """

    name = "option_pairs"
    input_schema = schemas.QUOTES

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.legs = self._batch_table("legs", schemas.LEGS, "c_date", "stocks_id")
        self.pairs = self._batch_table("pairs", schemas.PAIRS, "c_date")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        days = distinct_days(batch, "c_date")
        repartition = partial(gather_by_date, size=source_bytes(batch))
        with ScratchSpace(self.spark) as scratch:
            existing_legs = filter_affected_curves(
                self.legs.begin(batch_id, days), batch, scratch
            )
            new_legs = self.legs.add(
                unseen_legs(batch, existing_legs, repartition),
                batch_id,
                days,
                in_date_order=True,
            )
            legs = new_legs.withColumn("is_new", F.lit(True)).unionByName(
                existing_legs.withColumn("is_new", F.lit(False))
            )
            new_pairs = pair_legs(repartition(legs), carry=["is_new"]).where(
                "is_new_c OR is_new_p"
            )
            self.pairs.begin(batch_id, days)
            self.pairs.add(new_pairs, batch_id, days, in_date_order=True)

    def result(self) -> DataFrame:
        return self.pairs.read().drop("batch_id")


class CurveHeaders(StreamJob):
    """Updates curve headers by recomputing each curve affected by a batch from all of its legs received so far.

    Deduplication keeps the lowest ``ingest_seq`` even if it arrives last, so an update can also delete a header.
    """

    name = "curve_headers"
    input_schema = schemas.QUOTES

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.legs = self._batch_table("legs", schemas.LEGS, "c_date", "stocks_id")
        self.headers = self._result_table(
            "headers", schemas.CURVE_HEADERS, "c_date", "stocks_id"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        days = distinct_days(batch, "c_date")
        existing_legs = self.legs.begin(batch_id, days)
        new_legs = self.legs.add(first_legs(batch), batch_id, days)
        affected_keys = new_legs.select(*CURVE_KEY).distinct()
        with ScratchSpace(self.spark) as scratch:
            legs = gather_curves(
                new_legs.unionByName(
                    filter_affected_curves(existing_legs, new_legs, scratch)
                )
            )
            self.headers.for_keys_of(new_legs).upsert(
                headers_from_pairs(pair_legs(legs)), affected_keys, days
            )

    def result(self) -> DataFrame:
        return self.headers.read()


class LoadCoverage(StreamJob):
    """Reports date coverage, quote count and maximum delivery delay per underlying while a load runs."""

    name = "load_coverage"
    input_schema = schemas.columns(
        stocks_id=schemas.LONG, c_date=schemas.DATE, received_at=schemas.INSTANT
    )
    output_mode = "complete"

    def _launch(
        self, inbox: str, max_files_per_batch: int | None, **trigger
    ) -> StreamingQuery:
        # A query keeps one state store per shuffle partition for its lifetime and commits each one in every batch.
        # A partition count tuned for the batch jobs would be far too high for one row per underlying.
        n_state_stores = min(
            self.spark.sparkContext.defaultParallelism, MAX_STATE_STORES
        )
        with temporary_setting(
            self.spark, "spark.sql.shuffle.partitions", str(n_state_stores)
        ):
            return super()._launch(inbox, max_files_per_batch, **trigger)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay_days = F.datediff(millis_to_date(F.unix_millis("received_at")), "c_date")
        return load_coverage(stream_df, max_delay_days=F.max(delay_days))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        write_table(batch, self.folder, "report")

    def result(self) -> DataFrame:
        report_path = f"{self.folder}/report"
        if not files.exists(self.spark, report_path):
            return create_local_dataframe(self.spark, [], schemas.LIVE_COVERAGE)
        return self.spark.read.schema(schemas.LIVE_COVERAGE).parquet(report_path)
