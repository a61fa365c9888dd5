"""Incremental intraday realized volatility, updated from new closes without rescanning earlier ones.

Alongside its statistics, each symbol, day and interval stores two state columns: ``sealed`` holds the sums over its
finalized buckets, and ``tail`` holds the closes of the last finalized bucket and of the open bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from volmill.operators.bars import closing_bars, log_returns
from volmill.operators.realized import ANCHORED_MEAN, daily_statistics
from volmill.schemas import DOUBLE, INT, LONG, REALIZED_VOL, SYMBOL_DAY, columns

RUNNING_VOL = columns(
    REALIZED_VOL,
    sealed=columns(n_buckets=LONG, n_ret=LONG, sum_squares=DOUBLE),
    tail=ArrayType(columns(clock_ms=INT, close=DOUBLE)),
)
# One bucket's contribution to each daily sum.
SUM_EXPRESSIONS = {
    "n_buckets": "1L",
    "n_ret": "bigint(r IS NOT NULL)",
    "sum_squares": "coalesce(r * r, 0)",
}


def reached_ms() -> Column:
    """Return the time of day of the latest close in a state row."""
    return F.expr("element_at(tail, -1).clock_ms")


def update_running_vol(state: DataFrame, closes: DataFrame) -> DataFrame:
    """Merge minute closes into ``state``, initializing new days. Closes must be later than those already processed."""
    key = [*SYMBOL_DAY, "k"]
    ticks = closes.unionByName(state.select(*SYMBOL_DAY, F.inline("tail")))
    window = Window.partitionBy(*SYMBOL_DAY, "session_no", "k").orderBy("bucket_ms")
    tick = F.expr("struct(clock_ms, close_k AS close)")
    buckets = log_returns(closing_bars(ticks, [ANCHORED_MEAN.session])).withColumn(
        "tail",
        F.when(
            F.lead(tick).over(window).isNull(),
            F.array_compact(F.array(F.lag(tick).over(window), tick)),
        ),
    )

    def sum_exprs(condition: str) -> list[Column]:
        increments = {
            name: f"sum(IF({condition}, {term}, 0))"
            for name, term in SUM_EXPRESSIONS.items()
        }
        return [
            F.expr(f"coalesce(max(sealed.{name}), 0) + {value} AS {name}")
            for name, value in increments.items()
        ]

    daily_totals = (
        buckets.join(
            state.select(*key, "sealed", reached_ms().alias("reached_ms")), key, "left"
        )
        .where("reached_ms IS NULL OR clock_ms >= reached_ms")
        .groupBy(key)
        .agg(
            *sum_exprs("true"),
            F.struct(*sum_exprs("tail IS NULL")).alias("sealed"),
            F.max("tail").alias("tail"),
        )
    )
    return daily_statistics(daily_totals, ANCHORED_MEAN, "sealed", "tail")
