"""Load ledger audits: requested date ranges, unrecovered failures and row count reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volmill.functions.text import parse_iso_date

REQUEST_KEY = ("symbol", "dte_lo", "dte_hi", "abs_lo", "abs_hi")


def ledger_ranges(ledger: DataFrame) -> DataFrame:
    """Parse ``start_date`` and ``end_date`` as dates and return the ledger rows with a valid range."""
    parsed = ledger.withColumns(
        {name: parse_iso_date(name) for name in ("start_date", "end_date")}
    )
    return parsed.where("start_date <= end_date")


def ledger_reconciliation(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Reconcile each load's recorded row count with the number of quotes that have its ingestion ID."""
    actual_counts = quotes.groupBy("ingestion_id").agg(
        F.count("*").alias("landed_rows")
    )
    ledger_counts = ledger.selectExpr(
        "id AS ingestion_id", "nrows AS ledger_rows", "true AS recorded"
    )
    actual = F.col("landed_rows")
    expected = F.coalesce("ledger_rows", F.lit(0))
    finding = (
        F.when(F.isnull("recorded"), "unrecorded")
        .when(actual == expected, "match")
        .when(actual < expected, "missing_rows")
        .otherwise("extra_rows")
    )
    loads = ledger_counts.join(actual_counts, "ingestion_id", "full").fillna(
        {"landed_rows": 0}
    )
    return loads.select(
        "ingestion_id", "ledger_rows", "landed_rows", finding.alias("finding")
    )


def ledger_missing_ranges(ledger: DataFrame) -> DataFrame:
    """Find contiguous date ranges covered by a failed load but by no successful load of the same request.

    Each load emits +1 on its start date and -1 on the day after its end date. These deltas are aggregated by day
    before windowing, so a request has at most one row per calendar day regardless of retries.
    """
    status = F.upper("status")
    loads = (
        ledger_ranges(ledger)
        .withColumns(
            {"failed": status.startswith("ERR"), "succeeded": status.startswith("OK")}
        )
        .where("symbol IS NOT NULL AND (failed OR succeeded)")
    )
    daily_deltas = (
        loads.selectExpr(
            "*", "stack(2, start_date, 1, date_add(end_date, 1), -1) AS (day, step)"
        )
        .groupBy(*REQUEST_KEY, "day")
        .agg(
            F.expr("sum(IF(failed, step, 0)) AS failed"),
            F.expr("sum(IF(succeeded, step, 0)) AS succeeded"),
        )
    )
    request_window = Window.partitionBy(*REQUEST_KEY).orderBy("day")
    is_missing = (F.sum("failed").over(request_window) > 0) & (
        F.sum("succeeded").over(request_window) == 0
    )
    return (
        daily_deltas.withColumn("missing", is_missing)
        .withColumn(
            "turns",
            F.col("missing") != F.lag("missing", default=False).over(request_window),
        )
        .where("turns")
        .withColumn("next_turn", F.lead("day").over(request_window))
        .where("missing")
        .selectExpr(
            *REQUEST_KEY,
            "day AS range_start",
            "date_sub(next_turn, 1) AS range_end",
            "datediff(next_turn, day) AS n_days",
        )
    )
