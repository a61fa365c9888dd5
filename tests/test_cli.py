"""End-to-end CLI tests, from input files to stored tables."""

import json
from datetime import date

import pytest

from tests.builders import (
    make_call_put_pair,
    epoch_seconds,
    with_ingest_seq,
    make_quote,
    write_bar_file,
    write_parquet,
)
from tests.support import values
from volmill import cli, schemas


@pytest.fixture
def run(spark, warehouse, capsys):
    def invoke(command_line, status=0):
        assert (
            cli.main([*command_line.split(), "--root", warehouse.root], spark) == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out.replace(" ", "")

    return invoke


@pytest.fixture
def tickers(tmp_path):
    (tmp_path / "tickers.csv").write_text("Symbol\nAAA\n")
    return f"--tickers {tmp_path}/tickers.csv"


def test_options_commands(run, warehouse, tmp_path, tickers):
    source = write_parquet(
        tmp_path / "vendor.parquet",
        with_ingest_seq(make_call_put_pair()),
        schemas.QUOTES,
    )
    ingest_args = (
        f"--source {source} {tickers} --start 2024-01-01 --end 2024-01-31 --dte 0 90"
    )
    assert '|OK|{"by":"test"}|' in run(
        f'ingest-quotes {ingest_args} --note {{"by":"test"}}'
    )
    assert "|OK|" in run(f"ingest-quotes {ingest_args} --keep-unknown")
    assert "|symbol|AAA|2|" in run("count-quotes")
    assert "|1|2024-01-02|2024-01-02|2|" in run("load-coverage")
    assert "|102.0|0.2|0.25|" in run("build-curves --start 2024-05-01 --end 2024-05-02")
    assert "|refreshed|1|" in run(f"update-curves --new {source}")
    assert "|2024-03-15|1|" in run("publish-maturities --year 2024")
    assert "|true|" in run("publish-panel --tight 0.2")
    assert "|pairs|key|1|0|" in run("check-curves")
    assert "|pairs|vega|1|0|" in run("show-audits")
    assert "NEW" not in run("refresh-inventory")
    assert "AAA" not in run("missing-ranges")
    assert "|2024|AAA|OK|2|" in run(
        f"backfill-quotes --source {source} {tickers} --years 2023 2024"
    )
    assert "|0.25|" in run(
        f"backfill-to-maturities --source {source} {tickers} --years 2023 2024"
    )
    # The ingestion and backfill ranges overlap, so the raw folder now contains both quotes twice.
    outcomes = run("explain-rejections")
    assert "|paired|2|" in outcomes and "|repeat|2|" in outcomes


def test_response_commands(run, tmp_path):
    response = {
        "response_id": 1,
        "symbol": "AAA",
        "body": json.dumps([make_quote()], default=str),
    }
    source = write_parquet(tmp_path / "answers.parquet", [response], schemas.RESPONSES)
    assert "|1|1|AAA|" in run(f"land-responses --source {source}")
    assert "|response|" in run(f"merge-responses --source {source}")
    assert "|AAA|1|" in run(f"pull-responses --source {source}")


def test_adopt_raw_folder_imports_existing_files(run, tmp_path):
    write_parquet(
        tmp_path / "old" / "raw_BBB_2024-01-01_2024-01-31_x.parquet",
        make_call_put_pair(),
        schemas.QUOTE_FIELDS,
    )
    assert "|BBB|2|" in run(f"adopt-raw-folder --source {tmp_path}/old")


def test_bar_commands(run, warehouse, tmp_path, tickers):
    lines = [
        f"AAA,{epoch_seconds(f'2025-02-10T10:0{n}') * 1000},{100 + n}" for n in range(3)
    ]
    write_bar_file(tmp_path / "vendor", date(2025, 2, 10), "ticker,t,c", *lines)
    (tmp_path / "holidays.csv").write_text("holiday_date\n2025-02-11\n")
    date_args = (
        f"--holidays {tmp_path}/holidays.csv --start 2025-02-10 --end 2025-02-12"
    )
    ingest_args = f"--source {tmp_path}/vendor {tickers} {date_args}"
    assert "|2025-02-10|OK|3|NULL|\n|2025-02-12|MISSING|" in run(
        f"ingest-bars {ingest_args}"
    )
    bars_path = warehouse.bars().path
    one_minute_row = "|AAA|2025-02-10|1|3|2|"
    assert one_minute_row in run(
        f"daily-vol --bars {bars_path} --profile clock_mean --intervals 1"
    )
    assert one_minute_row in run(
        f"vol-table --bars {bars_path} --profile overnight_sum"
    )
    assert "|OK|1|" in run(f"pending-vol --bars {bars_path}/*")
    assert one_minute_row in run(f"flat-files-to-vol {ingest_args}")
    assert one_minute_row in run("vol-from-closes --profile overnight_sum")
    assert one_minute_row in run(f"correct-vol --bars {bars_path} --late {bars_path}")
    assert one_minute_row in run(f"stream --job realized_vol --inbox {bars_path}")


def test_stream_bar_lines_command(run, tmp_path, tickers, odd_dir):
    line = {
        "line_id": 1,
        "object_key": "2025/02/2025-02-07.csv.gz",
        "line_text": "aaa,5,1,2,3,0.5,17,1",
    }
    write_parquet(tmp_path / "inbox" / "1.parquet", [line], schemas.BAR_FILE_LINES)
    date_args = f"--holidays {odd_dir}/market_holidays.parquet --start 2025-02-01 --end 2025-02-28"
    output = run(
        f"stream-bar-lines --inbox {tmp_path}/inbox --listing {odd_dir}/bar_files.parquet {tickers} {date_args}"
    )
    assert "|2025-02-07|AAA|17|1.0|3.0|0.5|2.0|5|1|" in output


def test_query_command_writes_result(run, spark, warehouse, odd_dir):
    run(f"query --name load_universe --tables {odd_dir}")
    assert ("bars", "NA") in values(
        spark.read.parquet(warehouse.path("results", "load_universe")), "feed", "symbol"
    )


def test_missing_input_prints_error_and_exits_with_status_one(run):
    assert "No input matches" in run("build-curves", status=1)
