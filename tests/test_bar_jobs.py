"""Tests for the bar and realized-volatility jobs: stored output, failure isolation, reruns and resumption."""

import gzip
import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    bar,
    make_bars_df,
    epoch_seconds,
    make_holidays_df,
    table,
    make_tickers_df,
    write_bar_file,
    write_parquet,
)
from tests.support import assert_same_rows, count_jobs, parquet_mtimes, values
from volmill import schemas
from volmill.functions.time import epoch_outside_dates
from volmill.operators import realized
from volmill.operators.bar_lines import BarColumns
from volmill.operators.bars import normalize_bars
from volmill.plans import bar_ingest, end_to_end, full_landing
from volmill.sources import bar_folder, files
from volmill.sources.bar_folder import object_key, read_bar_folder, write_bar_folder
from volmill.sources.warehouse import Warehouse

MON, TUE, WED, THU, FRI = (date(2025, 2, day) for day in range(10, 15))
HEADER = "ticker,window_start,close"


def line(day, time, close, ticker="aaa"):
    return f"{ticker},{epoch_seconds(f'{day}T{time}')},{close}"


@pytest.fixture
def vendor(tmp_path):
    return tmp_path / "vendor files"


@pytest.fixture
def delivery(spark, vendor):
    return str(vendor), make_tickers_df(spark, "AAA"), make_holidays_df(spark), MON, FRI


@pytest.mark.usefixtures("either_file_access")
def test_bad_days_are_reported_without_failing_ingestion(warehouse, vendor, delivery):
    write_bar_file(
        vendor,
        MON,
        "c,ticker,t",
        "1.5,aaa,1739199600000",
        "n/a,AAA,1739199660000000001",
        "cut,",
        "2,ZZZ,3",
    )
    write_bar_file(vendor, TUE, HEADER, line(TUE, "10:00", 1, "ZZZ"))
    write_bar_file(vendor, WED, "sym,close", "ticker,close", "AAA,1")
    # Simulate a truncated download.
    truncated_path = write_bar_file(
        vendor, THU, HEADER, *(line(THU, "10:00", n) for n in range(50_000))
    )
    truncated_path.write_bytes(truncated_path.read_bytes()[:-2000])

    report = bar_ingest.ingest_bars(warehouse, *delivery).orderBy("file_date").collect()
    assert [row.status for row in report] == [
        "OK",
        "EMPTY",
        "ERROR",
        "ERROR",
        "MISSING",
    ]
    assert [row.n_rows for row in report] == [2, 0, 0, 0, 0]
    assert (
        report[2].message == "no_ticker_col" and "Unexpected end" in report[3].message
    )
    assert values(warehouse.bars().read(), "file_date", "window_start", "close") == [
        (MON, 1739199600000, 1.5),
        (MON, 1739199660000000001, None),
    ]
    ((source, text),) = values(
        bar_ingest.rejected_bar_lines(warehouse).read(), "object_key", "line_text"
    )
    assert source.endswith(object_key(MON)) and text == "cut,"


def test_corrupt_files_trigger_no_extra_spark_jobs(spark, tmp_path, vendor, delivery):
    days = [day for n in range(140) if (day := MON + timedelta(n)).weekday() < 5]
    paths = [write_bar_file(vendor, day, HEADER, line(day, "10:00", 1)) for day in days]
    reports = []

    def ingest(root):
        reports.append(
            bar_ingest.ingest_bars(
                Warehouse(spark, str(tmp_path / root)), *delivery[:3], MON, days[-1]
            )
        )

    n_jobs = count_jobs(spark, lambda: ingest("sound"))
    # Intentionally corrupt files: truncated, wrong checksum, invalid compressed data, not gzip, and empty.
    for path, variant in zip(paths[::10], [0, 1, 2, 3, 4] * 2, strict=True):
        data = path.read_bytes()
        path.write_bytes(
            [data[:-12], data[:-8] + bytes(8), data[:10] + b"\xff" * 30, b"text", b""][
                variant
            ]
        )
    assert count_jobs(spark, lambda: ingest("damaged")) == n_jobs
    assert (
        values(reports[1].where("status = 'ERROR' AND n_rows = 0"), "file_date")
        == days[::10]
    )
    assert Warehouse(spark, str(tmp_path / "damaged")).bars().read().count() == 90


def test_reads_lines_across_block_boundaries_with_mixed_line_endings(
    spark, vendor, monkeypatch
):
    monkeypatch.setattr(bar_folder, "BLOCK_CHARS", 5)
    text = "\N{BYTE ORDER MARK}ticker,c\r\nA,1\r\n\n\nÉÉÉÉÉÉÉ,2\rB,345\n\nC,6"
    write_bar_file(vendor, MON).write_bytes(
        gzip.compress(text[:20].encode()) + gzip.compress(text[20:].encode())
    )
    listing, lines, days = read_bar_folder(spark, str(vendor), [MON])
    assert values(listing, "header_line") == ["ticker,c"] and days == {MON: (None, 4)}
    assert values(lines, "line_text") == [
        "",
        "",
        "",
        "A,1",
        "B,345",
        "C,6",
        "ÉÉÉÉÉÉÉ,2",
    ]


def test_rerun_overwrites_successful_days_and_preserves_failed_days(
    warehouse, vendor, delivery
):
    for day in (MON, TUE, WED):
        write_bar_file(vendor, day, HEADER, line(day, "10:00", 1), "rejected")
    bar_ingest.ingest_bars(warehouse, *delivery)
    mtimes_before = parquet_mtimes(warehouse.bars().folder(WED))
    write_bar_file(vendor, MON, HEADER, line(MON, "10:00", 2))
    write_bar_file(vendor, TUE, HEADER)
    write_bar_file(vendor, WED).write_bytes(b"made-up bytes that are no gzip")
    bar_ingest.ingest_bars(warehouse, *delivery)
    assert values(warehouse.bars().read(), "file_date", "close") == [
        (MON, 2.0),
        (WED, 1.0),
    ]
    assert values(bar_ingest.rejected_bar_lines(warehouse).read(), "file_date") == [WED]
    assert parquet_mtimes(warehouse.bars().folder(WED)) == mtimes_before


@pytest.mark.parametrize(
    ("strict", "messages"), [(False, []), (True, ["no_venue_col"])]
)
def test_column_subset_writes_only_selected_columns(
    warehouse, vendor, delivery, strict, messages
):
    write_bar_file(vendor, MON, "ticker,close,venue,volume", "AAA,1,X,5")
    write_bar_file(vendor, TUE, "ticker,close", "AAA,2")
    selected_columns = BarColumns(["ticker", "close", "venue"], strict)
    report = bar_ingest.ingest_bars(warehouse, *delivery, selected_columns)
    assert values(report.where("status = 'ERROR'"), "message") == messages
    stored_columns = [
        pq.read_schema(path).names
        for path in parquet_mtimes(warehouse.bars(selected_columns).path)
    ]
    assert stored_columns == [["ticker", "close", "venue"]] * (2 - len(messages))


def test_column_subset_does_not_affect_full_bars_or_downstream_results(
    warehouse, vendor, delivery
):
    write_bar_file(
        vendor, MON, "ticker,t,c", line(MON, "10:00", 100), line(MON, "11:00", 101)
    )
    baseline = end_to_end.flat_files_to_realized_vol(warehouse, *delivery).toArrow()
    bar_ingest.ingest_bars(warehouse, *delivery, BarColumns(["t", "c"]))
    assert baseline.num_rows == 4
    assert_same_rows(
        end_to_end.flat_files_to_realized_vol(warehouse, *delivery), baseline
    )


def test_gzip_file_is_not_reread_after_initial_scan(spark, vendor):
    path = write_bar_file(vendor, MON, HEADER, line(MON, "10:00", 1), "cut", HEADER)
    lines = read_bar_folder(spark, str(vendor), [MON]).lines
    path.write_bytes(b"")
    assert values(lines, "line_text") == [line(MON, "10:00", 1), "cut", HEADER]


def test_full_landing_evolves_schema_and_preserves_existing_days(
    warehouse, vendor, delivery
):
    write_bar_file(vendor, MON, "ticker,close", "aaa,1", "ZZZ,2")
    write_bar_file(vendor, TUE, "Close,ticker,vw,close", ",AAA,1e1,3")
    full_landing.land_full_bars(warehouse, *delivery[:3], MON, MON)
    stored = full_landing.land_full_bars(warehouse, *delivery[:3], TUE, FRI)
    fields = stored.selectExpr(
        "feed_date",
        "fields.ticker.text",
        "fields.close.number close",
        "fields.vw.number vw",
    )
    assert values(fields, *fields.columns) == [
        (MON, "aaa", 1.0, None),
        (TUE, "AAA", None, 10.0),
    ]


def test_large_day_is_split_into_part_files_and_round_trips(spark, vendor):
    texts = {MON: [f"AAA,{n},1" for n in range(100)], TUE: ["AAA,2,1", "AAA,1,1"]}
    listing = [{"object_key": object_key(day), "header_line": HEADER} for day in texts]
    lines = [
        {"object_key": object_key(day), "line_text": text}
        for day in texts
        for text in texts[day]
    ]
    lines = table(
        spark,
        [row | {"line_id": n} for n, row in enumerate(lines)],
        schemas.BAR_FILE_LINES,
    )
    write_bar_folder(
        table(spark, listing, schemas.BAR_FILES), lines, str(vendor), lines_per_part=30
    )
    assert len(list((vendor / object_key(MON)).rglob("*.gz"))) == 4
    assert gzip.decompress(
        (vendor / object_key(TUE)).read_bytes()
    ).decode().split() == [HEADER, *texts[TUE]]
    actual_listing, actual_lines, _ = read_bar_folder(spark, str(vendor), [MON, TUE])
    assert values(actual_listing, "header_line") == [HEADER] * 5
    assert values(actual_lines, "line_text") == values(lines, "line_text")


def land(folder, file_name, day, *closes):
    bars = [bar(f"{day}T10:{minute:02d}", close) for minute, close in enumerate(closes)]
    return write_parquet(folder / file_name, bars, schemas.BARS)


def test_raw_epoch_filter_excludes_processed_dates_in_every_time_unit(spark):
    processed_dates = {
        day
        for n in range(4000)
        if (day := date(2020, 1, 1) + timedelta(n)).weekday() < 5
    }
    times = [
        f"2025-03-{day:02d}T{time}"
        for day in range(6, 12)
        for time in ("00:00:00", "23:59:59")
    ]
    rows = [
        bar(time, 1.0, window_start=epoch_seconds(time) * 1000**unit)
        for time in times
        for unit in range(4)
    ]
    pending = normalize_bars(
        make_bars_df(spark, rows).where(
            epoch_outside_dates("window_start", processed_dates)
        )
    )
    assert (
        values(pending, "trade_date") == [date(2025, 3, 8)] * 8 + [date(2025, 3, 9)] * 8
    )
