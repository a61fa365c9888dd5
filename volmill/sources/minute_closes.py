"""Store minute closes in a bucketed table, so computations per symbol and day need no shuffle.

The files are plain Parquet, partitioned by delivery date and bucketed by symbol and trade date, with one file per
bucket. A late-arriving bar therefore goes to the same bucket as the rest of its trade date. Spark's planner only gets
bucketing metadata from a catalog, so each session that opens the table registers it as an external table.
"""

import hashlib
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from volmill.operators import gathering
from volmill.operators.bars import repartition_session_closes, minute_closes
from volmill.operators.realized import SESSIONS
from volmill.schemas import DATE, MINUTE_CLOSES, columns
from volmill.sources import files
from volmill.sources.tables import COMPRESSION, DatedTable, Day, distinct_days

LANDED_CLOSES = columns(MINUTE_CLOSES, file_date=DATE)
FILE_TRADE_DATES = columns(file_date=DATE, trade_date=DATE)
EMPTY_CLOSES_SQL = (
    f"SELECT {', '.join(f'NULL AS {name}' for name in MINUTE_CLOSES.names)} LIMIT 0"
)


def _filter_file_dates(df: DataFrame, file_dates: Iterable[Day]) -> DataFrame:
    file_dates = set(file_dates)
    date_filter = F.col("file_date").isin(sorted(file_dates - {None}))
    return df.where(
        date_filter | F.isnull("file_date") if None in file_dates else date_filter
    )


def estimate_bucket_count(bars: DataFrame) -> int:
    """Estimate how many buckets keep each task's input within the target size, with at least one per core."""
    n_cores = bars.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(gathering.source_bytes(bars) / gathering.TASK_BYTES))


class MinuteCloses:
    """The minute closes needed by all realized volatility definitions, stored under ``folder``.

    ``n_buckets`` (one per core by default) is the number of tasks that read the table. It is persisted on first
    use and cannot be changed afterwards.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int | None = None):
        self.spark = spark
        self.path = files.qualify_path(spark, f"{folder}/closes")
        self._held = DatedTable(
            spark, f"{folder}/held_dates", FILE_TRADE_DATES, "file_date", monthly=True
        )
        bucket_count_path = f"{folder}/_buckets"
        if not (
            files.exists(spark, bucket_count_path)
            and files.read_text(spark, bucket_count_path)
        ):
            files.write_text(
                spark,
                bucket_count_path,
                str(n_buckets or spark.sparkContext.defaultParallelism),
            )
        self.n_buckets = int(files.read_text(spark, bucket_count_path))
        if n_buckets not in (None, self.n_buckets):
            raise ValueError(
                f"{self.path} has {self.n_buckets} buckets, which cannot be changed"
            )
        self.name = f"volmill_minute_closes_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}_{self.n_buckets}"
        self._register()

    def _register(self) -> None:
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({LANDED_CLOSES.toDDL()}) USING parquet
            OPTIONS (compression '{COMPRESSION}', partitionOverwriteMode 'dynamic')
            PARTITIONED BY (file_date)
            CLUSTERED BY (symbol, trade_date) SORTED BY (symbol, trade_date, clock_ms) INTO {self.n_buckets} BUCKETS
            LOCATION '{location}'"""
        )
        if files.exists(self.spark, self.path):
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def land(self, bars: DataFrame, file_dates: Iterable[Day] = ()) -> None:
        """Overwrite ``file_date`` partitions from normalized bars, truncating any in ``file_dates`` that get no rows.

        A single shuffle moves the bars to their buckets, where they are aggregated by minute, so each task writes one
        file per ``file_date``. Spark commits the new files last, so a failed job leaves the existing closes intact.
        """
        bucketed_bars = repartition_session_closes(
            bars, SESSIONS, ["file_date"], self.n_buckets
        )
        observation = Observation()
        closes = minute_closes(bucketed_bars, SESSIONS, ["file_date"]).select(
            *LANDED_CLOSES.names
        )
        closes.observe(
            observation, F.collect_set(F.array("file_date")).alias("days")
        ).write.insertInto(self.name, True)
        written_dates = {day for (day,) in observation.get["days"]}
        for day in set(file_dates) - written_dates:
            partition = f"file_date = DATE '{day}'" if day else "file_date = NULL"
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partition}) {EMPTY_CLOSES_SQL}"
            )
        self._held.append(
            _filter_file_dates(self.read(), written_dates)
            .select(*FILE_TRADE_DATES.names)
            .distinct()
        )

    def dates_held(self, file_dates: Iterable[Day]) -> set[Day]:
        """Return every trade date that these partitions contain, or contained before being overwritten."""
        return set(distinct_days(self._held.read(file_dates), "trade_date"))

    def read(self, trade_dates: Iterable[Day] | None = None) -> DataFrame:
        """Read all closes, or only those for ``trade_dates``, pruning to the partitions that contain them."""
        closes = self.spark.table(self.name)
        if trade_dates is None:
            return closes
        date_filter = F.col("trade_date").isin(sorted(trade_dates))
        return _filter_file_dates(
            closes, distinct_days(self._held.read().where(date_filter), "file_date")
        ).where(date_filter)
