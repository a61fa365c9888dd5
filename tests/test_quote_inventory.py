"""Tests for the raw quote file inventory and the jobs that ingest quotes into the raw folder."""

import json
import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_call_put_pair,
    make_quote,
    corrupt_data_pages,
    corrupt_file,
    table,
    write_parquet,
)
from tests.support import assert_same_rows, parquet_mtimes, values
from volmill import schemas
from volmill.operators.calendar import whole_years
from volmill.operators.dedup import dedup_quotes
from volmill.plans import curve_build, raw_folder
from volmill.sources.quote_files import read_drifting_quotes
from volmill.sources.scans import read_quotes
from volmill.sources.warehouse import CURVE_TABLES

SPAN = "2024-01-01_2024-03-31_DTE0_30_Δ0.2_0.5"


def deliver(folder, name, quotes, second=0, schema=schemas.QUOTE_FIELDS):
    path = Path(write_parquet(Path(folder, f"{name}.parquet"), quotes, schema))
    os.utime(path, (1_700_000_000 + second,) * 2)
    return path


def make_pair_in_year(year, **overrides):
    return make_call_put_pair(
        c_date=date(year, 6, 1), expiration_date=date(year, 8, 13), **overrides
    )


def values_by_file_name(df, *column_names):
    return values(
        df.withColumn("name", F.regexp_extract("path", r"(\w+)\.parquet", 1)),
        "name",
        *column_names,
    )


@pytest.mark.usefixtures("either_file_access")
def test_refresh_reports_changes_and_skips_unchanged_files(warehouse):
    inventory = warehouse.quote_inventory()
    folder = warehouse.raw_quotes
    unchanged_path = deliver(
        folder,
        "steady",
        [
            make_quote(),
            make_quote(stocks_id=2, c_date=None),
            make_quote(stocks_id=None),
        ],
    )
    deliver(folder, "revised", make_pair_in_year(2020))
    removed_path = deliver(folder, "withdrawn", [])
    assert values_by_file_name(inventory.refresh(), "status") == [
        ("revised", "NEW"),
        ("steady", "NEW"),
        ("withdrawn", "NEW"),
    ]

    corrupt_file(unchanged_path)
    deliver(folder, "revised", make_pair_in_year(2021), second=1)
    deliver(folder, "ancient", make_pair_in_year(2006), second=-1000)
    removed_path.rename(removed_path.with_suffix(".withdrawn"))
    changes = values_by_file_name(inventory.refresh(), "status")
    assert changes == [
        ("ancient", "NEW"),
        ("revised", "CHANGED"),
        ("withdrawn", "REMOVED"),
    ]
    assert values_by_file_name(
        inventory.entries(), "file_no", "n_rows", "n_undated", "n_underlyings", "max_d"
    ) == [
        ("ancient", 4, 2, 0, 1, date(2006, 6, 1)),
        ("revised", 5, 2, 0, 1, date(2021, 6, 1)),
        ("steady", 2, 3, 1, 2, date(2024, 1, 2)),
    ]
    mtimes_before = parquet_mtimes(inventory.folder)
    assert (
        inventory.refresh().isEmpty()
        and parquet_mtimes(inventory.folder) == mtimes_before
    )


@pytest.mark.usefixtures("either_file_access")
def test_unreadable_files_are_reported_and_fail_only_strict_builds(warehouse):
    inventory = warehouse.quote_inventory()
    folder = warehouse.raw_quotes
    deliver(folder, "sound", make_call_put_pair())
    # The remaining files are intentionally invalid.
    corrupt_data_pages(deliver(folder, "pages", make_call_put_pair()))
    deliver(folder, "blank", []).write_bytes(b"")
    deliver(folder, "junk", []).write_bytes(b"no Parquet at all")
    pq.write_table(
        pa.table([[1.0], [2.0]], ["iv", "iv"]), Path(folder, "twins.parquet")
    )
    unreadable = values_by_file_name(
        inventory.refresh().where("status = 'UNREADABLE' AND message IS NOT NULL")
    )
    assert unreadable == ["blank", "junk", "pages", "twins"]
    assert inventory.read().count() == 2
    with pytest.raises(ValueError, match="blank.parquet: no readable Parquet file"):
        curve_build.build_curves(warehouse)


def test_year_rebuild_skips_files_from_other_years(warehouse):
    folder = warehouse.raw_quotes
    schema_without_vega = schemas.columns(
        [field for field in schemas.QUOTE_FIELDS if field.name != "vega"]
    )
    other_year_paths = [
        deliver(folder, "a", make_pair_in_year(2019), schema=schema_without_vega),
        deliver(folder, "b", make_pair_in_year(2022)),
    ]
    deliver(folder, "c", make_pair_in_year(2020) + make_pair_in_year(2021))
    warehouse.quote_inventory().refresh()
    for path in other_year_paths:
        corrupt_file(path)
    deliver(folder, "d", make_pair_in_year(2021, stocks_id=2))
    headers = curve_build.build_curves(warehouse, whole_years(2021))
    assert values(headers, "stocks_id", "c_date") == [
        (1, date(2021, 6, 1)),
        (2, date(2021, 6, 1)),
    ]


def test_files_are_pruned_by_date_and_underlying(spark, warehouse):
    quotes_by_file = {
        "own": make_pair_in_year(2020),
        "other_year": make_pair_in_year(2021),
        "other_underlying": make_pair_in_year(2020, stocks_id=2),
        "combined": make_pair_in_year(2020) + make_pair_in_year(2020, stocks_id=2),
    }
    for name, quotes in quotes_by_file.items():
        deliver(warehouse.raw_quotes, name, quotes)
    inventory = warehouse.quote_inventory()
    inventory.refresh()
    assert values_by_file_name(
        inventory.holding(table(spark, make_pair_in_year(2020), schemas.CURVE))
    ) == ["combined", "own"]


@pytest.mark.parametrize("read", [read_quotes, read_drifting_quotes])
def test_dedup_without_ingest_seq_keeps_first_row_of_oldest_file(spark, tmp_path, read):
    def make_duplicates(first_iv):
        return [
            make_quote(stocks_id=n, iv=iv)
            for iv in (first_iv, 0.1, 0.9)
            for n in range(30)
        ]

    deliver(tmp_path, f"raw_AAA_{SPAN}", make_duplicates(0.3), second=1)
    oldest_path = deliver(tmp_path, f"raw_Z_B%2FC_{SPAN}", make_duplicates(0.5))
    for source in (tmp_path, oldest_path):
        assert (
            values(dedup_quotes(read(spark, str(source))), "symbol", "iv")
            == [("Z_B/C", 0.5)] * 30
        )


def test_adopt_raw_folder_deduplicates_consistently_across_reruns(warehouse):
    folder = warehouse.path("raw")
    deliver(
        folder,
        f"raw_ALL_{SPAN}",
        [make_quote(), make_quote(stocks_id=2, symbol="OWN")],
        second=2,
        schema=schemas.QUOTES,
    )
    deliver(
        folder,
        f"raw_BRK_B_{SPAN}",
        [
            make_quote(stocks_id=3, iv=None),
            *make_call_put_pair(iv=0.4),
            make_quote(stocks_id=3),
        ],
    )
    original_mtimes = parquet_mtimes(folder)
    deduplicated = raw_folder.adopt_raw_folder(warehouse, folder)
    assert values(deduplicated, "file_no", "row_no", "symbol", "iv", "n_copies") == [
        (1, 1, "BRK_B", None, 2),
        (1, 2, "BRK_B", 0.4, 2),
        (1, 3, "BRK_B", 0.4, 1),
        (2, 2, "OWN", 0.25, 1),
    ]
    first_run_rows = deduplicated.drop("n_copies").toArrow()
    # A late-arriving file is ordered after known files, regardless of its modification time.
    deliver(folder, f"raw_AAA_{SPAN}", make_call_put_pair(iv=0.9), second=-5)
    assert_same_rows(
        raw_folder.adopt_raw_folder(warehouse, folder).drop("n_copies"), first_run_rows
    )
    assert values(warehouse.curve_table("curve_headers").read(), "iv_atm") == [0.4]
    assert original_mtimes.items() < parquet_mtimes(folder).items()


def test_pull_ingests_wide_responses_and_builds_curves(spark, warehouse):
    # Synthetic vendor responses.
    extra_fields = {f"f{n}": n for n in range(2001)} | {
        "µ": 1,
        "μ": 2,
        "s": 3,
        "ſ": 4,
        "Note": "first",
        "note": "second",
    }
    quote_without_delta = {
        name: value
        for name, value in make_quote(stocks_id=2).items()
        if name != "delta"
    }
    bodies = [
        (
            "AAA",
            [
                make_quote(price_strike=90.0, delta=0.95),
                *make_call_put_pair(call=extra_fields),
            ],
        ),
        ("AAA", [make_quote(price_strike=90.0), make_quote(iv=0.9)]),
        ("", [quote_without_delta]),
        ("IDLE", []),
        ("BAD", {"error": "busy"}),
    ]
    rows = [
        {"response_id": n, "symbol": symbol, "body": json.dumps(body, default=str)}
        for n, (symbol, body) in enumerate(bodies)
    ]
    for _ in range(2):
        ingested = raw_folder.pull_responses(
            warehouse, table(spark, rows, schemas.RESPONSES)
        )
        assert values(ingested, "response_id", "item_no", "symbol") == [
            (0, 2, "AAA"),
            (0, 3, "AAA"),
            (2, 1, ""),
        ]
    field_names = ["f2000", "µ", "μ", "s", "ſ", "note"]
    field_values = (
        ingested.where("item_no = 2")
        .select([F.col("fields")[name]["text"] for name in field_names])
        .first()
    )
    assert list(field_values) == ["2000", "1", "2", "3", "4", "first"]
    assert [warehouse.curve_table(name).read().count() for name in CURVE_TABLES] == [
        1
    ] * 4
    report = spark.read.parquet(warehouse.path("reports", "pulls"))
    expected_report = [
        ("", "OK", 1),
        ("AAA", "OK", 2),
        ("BAD", "SKIP", 0),
        ("IDLE", "SKIP", 0),
    ]
    assert values(report, "symbol", "status", "nrows") == expected_report
    assert values(
        spark.read.parquet(warehouse.path("rejected", "responses")), "symbol"
    ) == ["BAD"]
