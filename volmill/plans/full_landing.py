"""Ingest both feeds with all vendor columns, so that no data is lost when a vendor's schema evolves.

A column ``vw`` is read as ``fields.vw.text`` or ``fields.vw.number``. A later delivery may add any number of new
columns, which are null in the earlier rows.
"""

from datetime import date

from pyspark.sql import DataFrame

from volmill.operators.calendar import trading_days
from volmill.operators.open_columns import with_line_fields
from volmill.operators.responses import parse_response_fields
from volmill.plans import bar_ingest, quote_ingest
from volmill.sources.scratch import materialize
from volmill.sources.tables import append_new_rows, distinct_days
from volmill.sources.warehouse import Warehouse


def land_full_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Append the records of valid responses that are not stored yet, report invalid ones, and return the table."""
    parsed = materialize(parse_response_fields(responses))
    path = warehouse.path("raw", "full_quotes")
    quote_ingest.report_rejected_responses(warehouse, parsed)
    records = parsed.selectExpr(
        "response_id", "item_no", "chunk_start AS feed_date", "fields"
    )
    return append_new_rows(records.where("item_no IS NOT NULL"), path, "response_id")


def land_full_bars(
    warehouse: Warehouse,
    source: str,
    tickers: DataFrame,
    holidays: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Overwrite the delivered days with the listed tickers' rows, report each day's status, and return the table."""
    days = sorted(distinct_days(trading_days(holidays, start, end), "trade_date"))
    delivery = bar_ingest.read_bar_delivery(source, tickers, days)
    rows = with_line_fields(delivery.lines.where("is_sound")).selectExpr(
        "file_date AS feed_date", "fields"
    )
    table = warehouse.by_day("raw/full_bars", rows.schema, "feed_date")
    table.replace(rows, delivery.usable_days)
    bar_ingest.report_day_outcomes(
        warehouse, f"full_{start}_{end}", days, delivery.days
    )
    return table.read()
