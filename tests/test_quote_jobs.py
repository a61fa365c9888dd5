"""Tests for the write, overwrite, idempotency and resume behavior of the quote and curve jobs."""

import json
import logging
import math
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_call_put_pair,
    with_ingest_seq,
    make_quote,
    make_quotes_df,
    table,
    make_tickers_df,
    write_parquet,
)
from tests.support import (
    assert_same_rows,
    count_jobs,
    parquet_mtimes,
    stopped_at,
    values,
)
from volmill import schemas
from volmill.operators.calendar import whole_years
from volmill.operators.open_columns import column_profile
from volmill.operators.pairs import PairThresholds, option_pairs
from volmill.operators.pulls import Pull
from volmill.plans import curve_build, end_to_end, full_landing, quote_ingest
from volmill.sources.pull_outputs import PullOutput
from volmill.sources.scans import read_quotes
from volmill.sources.tables import DatedTable
from volmill.sources.warehouse import CURVE_TABLES, Warehouse

PULL = Pull(date(2024, 1, 1), date(2024, 1, 31), dte=(0, 90))


def make_pair_in_year(year, **overrides):
    return make_call_put_pair(
        c_date=date(year, 6, 1), expiration_date=date(year, 8, 13), **overrides
    )


def test_pull_writes_one_partition_per_symbol_with_data(spark, warehouse):
    source = make_quotes_df(
        spark,
        [
            make_quote(),
            make_quote(),
            make_quote(symbol="B/C+D"),
            make_quote(symbol="UNLISTED"),
        ],
    )
    tickers = make_tickers_df(spark, "AAA", " AAA", "B/C+D", "IDLE")
    result = quote_ingest.ingest_quotes(warehouse, source, tickers, PULL, combine=True)
    assert (
        result.per_symbol.name
        == "pull=2024-01-01_2024-01-31_dte0-90_delta0.2-0.5_parquet"
    )
    assert len(list(Path(result.per_symbol.path).glob("symbol=*"))) == 2
    report = values(result.report, "symbol", "status", "nrows")
    assert report == [("AAA", "OK", 1), ("B/C+D", "OK", 1), ("IDLE", "SKIP", 0)]
    assert sum(values(result.report, "bytes")) == sum(
        path.stat().st_size for path in parquet_mtimes(warehouse.raw_quotes)
    )
    assert values(result.combined.read(), "symbol") == ["AAA"]
    assert values(read_quotes(spark, warehouse.raw_quotes), "ingest_seq", "symbol") == [
        (1, "AAA"),
        (3, "B/C+D"),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_rerun_overwrites_only_its_own_outputs(spark, warehouse, file_format):
    def run_pull(quotes, *symbols, spec=PULL):
        args = (
            make_quotes_df(spark, quotes),
            make_tickers_df(spark, *symbols),
            spec,
            file_format,
        )
        return quote_ingest.ingest_quotes(warehouse, *args, combine=True)

    def get_output_mtimes():
        paths_by_zone = (
            Path(warehouse.path(zone)).rglob(f"*.{file_format}")
            for zone in ("raw", "combined")
        )
        return {
            (path, path.stat().st_mtime_ns) for paths in paths_by_zone for path in paths
        }

    quotes = [
        make_quote(),
        make_quote(symbol="B/B", stocks_id=2),
        make_quote(symbol="CCC", stocks_id=3),
    ]
    run_pull(quotes, "B/B", spec=replace(PULL, dte=(0, 99)))
    run_pull(quotes, "AAA")
    mtimes_before = get_output_mtimes()
    initial_run = run_pull(quotes, "B/B", "CCC")
    for df in (initial_run.quotes, initial_run.combined.read(), initial_run.report):
        assert values(df, "symbol") == ["B/B", "CCC"]

    rerun = run_pull([quotes[2] | {"iv": 0.5}], "B/B", "CCC")
    assert values(rerun.per_symbol.read(), "symbol", "iv") == [
        ("AAA", 0.25),
        ("B/B", 0.25),
        ("CCC", 0.5),
    ]
    assert values(rerun.report, "symbol", "status", "nrows") == [
        ("B/B", "SKIP", 0),
        ("CCC", "OK", 1),
    ]
    assert (
        values(rerun.quotes, "symbol", "iv")
        == values(rerun.combined.read(), "symbol", "iv")
        == [("CCC", 0.5)]
    )
    assert len(mtimes_before) == 4 and mtimes_before < get_output_mtimes()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_pull_preserves_all_source_columns(spark, warehouse, file_format):
    extra_columns = ["-ingest_seq AS `Open.Interest`", "'x' AS others", "0.5D AS first"]
    source = make_quotes_df(spark, [make_quote(), make_quote()]).selectExpr(
        *schemas.QUOTES.names, *extra_columns
    )
    result = quote_ingest.ingest_quotes(
        warehouse,
        source,
        make_tickers_df(spark, "AAA"),
        PULL,
        file_format,
        combine=True,
    )
    for df in (result.quotes, result.combined.read()):
        assert_same_rows(df, source.where("ingest_seq = 1"))


def test_empty_pull_writes_no_combined_output(spark, warehouse):
    source = make_quotes_df(spark, [])
    tickers = make_tickers_df(spark, "AAA")
    result = quote_ingest.ingest_quotes(warehouse, source, tickers, PULL, combine=True)
    assert not Path(result.combined.path).exists()


def test_csv_output_round_trips_all_values(spark, warehouse):
    strings = [None, "", " padded ", 'a "b", c\\', "two\nlines"]
    numbers = [None, math.nan, -math.inf, 0.1 + 0.2, 1e-300]
    source = make_quotes_df(
        spark,
        [
            make_quote(option_symbol=text, iv=iv)
            for text, iv in zip(strings, numbers, strict=True)
        ],
    )
    result = quote_ingest.ingest_quotes(
        warehouse, source, make_tickers_df(spark, "AAA"), PULL, "csv", combine=True
    )
    assert_same_rows(result.per_symbol.read(), source)
    assert_same_rows(result.combined.read(), result.per_symbol.read())
    assert (
        next(Path(result.per_symbol.path).rglob("*.csv"))
        .read_text()
        .startswith("ingest_seq,stocks_id,")
    )


def test_backfill_resumes_from_partially_written_year(spark, warehouse, caplog):
    args = (
        make_quotes_df(spark, make_pair_in_year(2020) + make_pair_in_year(2022)),
        make_tickers_df(spark, "AAA"),
        2020,
        2023,
    )
    with stopped_at(PullOutput, "finish", call=3):
        quote_ingest.backfill_quotes(warehouse, *args)
    completed_mtimes = parquet_mtimes(
        quote_ingest.yearly_outputs(warehouse, 2020, 2020)[2020].path
    )
    caplog.clear()
    with caplog.at_level(logging.INFO, "volmill"):
        quote_ingest.backfill_quotes(warehouse, *args)
    summary = quote_ingest.backfill_summary(warehouse, *args[1:])
    assert values(summary, "year", "n_rows") == [
        (2020, 2),
        (2021, 0),
        (2022, 2),
        (2023, 0),
    ]
    assert completed_mtimes.items() < parquet_mtimes(warehouse.raw_quotes).items()
    events = ("started", "finished")
    assert caplog.messages == [
        f"Backfill of {year} {event}" for year in (2022, 2023) for event in events
    ]


def test_backfill_reads_source_once_for_all_years(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    quotes = make_quotes_df(
        spark, [row for year in range(2019, 2023) for row in make_pair_in_year(year)]
    )
    args = make_tickers_df(spark, "AAA"), 2020, 2023
    quote_ingest.backfill_quotes(
        warehouse, quotes.mapInArrow(count_rows, quotes.schema), *args
    )
    summary = quote_ingest.backfill_summary(warehouse, *args)
    assert values(summary, "year", "n_rows") == [
        (2020, 2),
        (2021, 2),
        (2022, 2),
        (2023, 0),
    ]
    assert rows_read.value == 8


def test_backfill_ingests_only_new_symbols_and_refreshes_maturities(spark, warehouse):
    def run_backfill(iv, *symbols):
        source = make_quotes_df(
            spark,
            make_pair_in_year(2020, iv=iv)
            + make_pair_in_year(2020, iv=iv, symbol="BBB", stocks_id=2),
        )
        maturities = end_to_end.backfill_to_maturities(
            warehouse, source, make_tickers_df(spark, *symbols), 2020, 2021
        )
        return values(maturities, "stocks_id", "iv_atm")

    assert run_backfill(0.25, "AAA") == [(1, 0.25)]
    first_run_mtimes = parquet_mtimes(warehouse.raw_quotes)
    assert run_backfill(0.5, "AAA", "BBB") == [(1, 0.25), (2, 0.5)]
    assert first_run_mtimes.items() < parquet_mtimes(warehouse.raw_quotes).items()
    second_run_mtimes = parquet_mtimes(warehouse.root)
    assert (
        run_backfill(0.75, "AAA")
        == run_backfill(0.75, "BBB", "AAA")
        == [(1, 0.25), (2, 0.5)]
    )
    assert parquet_mtimes(warehouse.root) == second_run_mtimes

    revised_quotes = make_quotes_df(spark, make_pair_in_year(2020, iv=0.75))
    quote_ingest.backfill_quotes(
        warehouse,
        revised_quotes,
        make_tickers_df(spark, "AAA"),
        2020,
        2021,
        overwrite=True,
    )
    assert run_backfill(1.0, "AAA") == [(1, 0.75), (2, 0.5)]


def responses(spark, *bodies, fetch_error=None):
    # Synthetic vendor responses. String bodies pass through as is, so they can be intentionally malformed.
    payloads = [
        json.dumps(body, default=str) if isinstance(body, list) else body
        for body in bodies
    ]
    rows = [
        {"response_id": n, "body": payload, "fetch_error": fetch_error}
        for n, payload in enumerate(payloads)
    ]
    return table(spark, rows, schemas.RESPONSES)


def test_invalid_responses_are_quarantined_with_reason(spark, warehouse):
    raw_responses = responses(
        spark,
        [make_quote()],
        [],
        None,
        '[{"iv": 1}, {"iv"',
        '{"state": 1}',
        "[{'iv': 1}]",
        '[{"iv": NaN}]',
    )
    failed_responses = responses(
        spark, [make_quote()], fetch_error="timed out"
    ).withColumn("response_id", F.lit(9).cast("bigint"))
    assert values(
        quote_ingest.land_responses(warehouse, raw_responses.union(failed_responses)),
        "response_id",
        "iv",
    ) == [(0, 0.25)]
    reasons = dict(
        values(
            spark.read.parquet(warehouse.path("rejected", "responses")),
            "response_id",
            "reason",
        )
    )
    assert sorted(reasons) == [2, 3, 4, 5, 6, 9]
    assert [reasons[n] for n in (2, 3, 4, 9)] == [
        "empty_body",
        "malformed_json",
        "not_an_array_of_objects",
        "fetch_error: timed out",
    ]


def test_unknown_fields_are_ignored_and_type_mismatches_become_null(spark, warehouse):
    body = r'[{"iv":0.2,"meta":{"a":1,"a":2}}, {"iv":0.3,"call_put":"\"C\\"}, {"iv":"0.4","call_put":5,"dte":7}]'
    ingested = quote_ingest.land_responses(warehouse, responses(spark, body))
    assert values(ingested, "item_no", "iv", "call_put", "dte") == [
        (1, 0.2, None, None),
        (2, 0.3, '"C\\', None),
        (3, None, None, 7),
    ]


def test_later_response_batches_are_appended_idempotently(spark, warehouse):
    raw_responses = responses(
        spark, [make_quote()], "broken", [make_quote(), make_quote()]
    )
    quote_ingest.land_responses(warehouse, raw_responses.where("response_id < 2"))
    assert values(
        quote_ingest.land_responses(warehouse, raw_responses.where("response_id > 0")),
        "response_id",
    ) == [0, 2, 2]
    assert values(
        quote_ingest.land_responses(warehouse, raw_responses), "response_id"
    ) == [0, 2, 2]
    assert values(
        spark.read.parquet(warehouse.path("rejected", "responses")), "response_id"
    ) == [1]


def test_full_landing_accepts_new_fields_and_preserves_existing_rows(spark, warehouse):
    raw_responses = responses(
        spark,
        '[{"IV": 1, "iv": 2}]',
        '[{"iv": "n/a", "x.y": {"a": "b"}}, {"iv": null, "Iv": 3}]',
        "[",
    )
    full_landing.land_full_responses(warehouse, raw_responses.where("response_id = 0"))
    ingested = full_landing.land_full_responses(warehouse, raw_responses)
    fields = ingested.selectExpr(
        "response_id",
        "fields.iv.text",
        "fields.iv.number",
        "fields.`x.y`.text AS nested",
    )
    assert values(fields, *fields.columns) == [
        (0, "1", 1.0, None),
        (1, None, None, None),
        (1, "n/a", None, '{"a":"b"}'),
    ]
    profile = values(
        column_profile(ingested),
        "column_name",
        "n_rows",
        "n_values",
        "n_numbers",
        "max_number",
    )
    assert profile == [("iv", 3, 2, 1, 1.0), ("x.y", 3, 1, 0, None)]


def test_merge_deduplicates_before_delta_filter_and_inserts_only_new_keys(
    spark, warehouse
):
    quote_ingest.initialize_merged_quotes(
        warehouse, make_quotes_df(spark, [make_quote(), make_quote(c_date=None)])
    )
    mtimes_before = parquet_mtimes(warehouse.merged_quotes().path)
    existing_key_quotes = [make_quote(iv=0.9), make_quote(c_date=None, iv=0.9)]
    excluded_quotes = [
        make_quote(price_strike=1.0, delta=0.99),
        make_quote(price_strike=1.0),
    ]
    raw_responses = responses(
        spark,
        existing_key_quotes + excluded_quotes,
        [make_quote(price_strike=2.0), make_quote(price_strike=2.0, iv=0.9)],
    )
    for _ in range(2):
        merged = quote_ingest.merge_responses(warehouse, raw_responses)
        assert values(merged, "price_strike", "iv", "origin") == [
            (2, 0.25, "response"),
            *[(100, 0.25, "landed")] * 2,
        ]
    assert (
        mtimes_before.items() < parquet_mtimes(warehouse.merged_quotes().path).items()
    )


def test_ledger_regenerates_id_on_collision(spark, warehouse):
    result = quote_ingest.ingest_quotes(
        warehouse,
        make_quotes_df(spark, [make_quote()]),
        make_tickers_df(spark, "AAA"),
        PULL,
    )
    fake_uuids = [SimpleNamespace(hex=text) for text in ("same", "same", "other")]
    with mock.patch.object(
        quote_ingest, "uuid", mock.Mock(**{"uuid4.side_effect": fake_uuids})
    ):
        first_entry = quote_ingest.record_pull(warehouse, result).first()
        second_entry = quote_ingest.record_pull(warehouse, result, {"retry": 2}).first()
    assert first_entry.id != second_entry.id and (
        first_entry.params,
        second_entry.params,
    ) == ("{}", '{"retry": 2}')
    assert sorted(quote_ingest.read_ledger(warehouse).collect()) == sorted(
        [first_entry, second_entry]
    )


def test_rebuilding_or_clearing_year_preserves_other_partitions(spark, warehouse):
    write_parquet(
        Path(warehouse.raw_quotes, "all.parquet"),
        with_ingest_seq(make_pair_in_year(2020) + make_pair_in_year(2021)),
        schemas.QUOTES,
    )
    assert curve_build.build_curves(warehouse).count() == 2
    mtimes_2020 = {
        path: mtime
        for path, mtime in parquet_mtimes(warehouse.path("curated")).items()
        if "=2020" in str(path)
    }
    assert len(mtimes_2020) == len(CURVE_TABLES)

    revised_quotes = make_quotes_df(
        spark, make_pair_in_year(2020, iv=0.5) + make_pair_in_year(2021, iv=0.5)
    )
    assert values(
        curve_build.build_curves(warehouse, whole_years(2021), revised_quotes), "iv_atm"
    ) == [0.25, 0.5]
    curve_build.build_curves(warehouse, whole_years(2021), make_quotes_df(spark, []))
    assert all(
        values(warehouse.curve_table(name).read(), "c_date") == [date(2020, 6, 1)]
        for name in CURVE_TABLES
    )
    assert mtimes_2020.items() <= parquet_mtimes(warehouse.path("curated")).items()
    assert set(values(curve_build.check_curves(warehouse), "n_breaches")) == {0}


def test_invalid_raw_folder_fails_build_without_modifying_outputs(spark, warehouse):
    curve_build.build_curves(
        warehouse, quotes=make_quotes_df(spark, make_call_put_pair())
    )
    mtimes_before = parquet_mtimes(warehouse.path("curated"))
    Path(warehouse.raw_quotes).mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        curve_build.build_curves(warehouse)

    schema_without_vega = schemas.columns(
        [field for field in schemas.QUOTES if field.name != "vega"]
    )
    for name, schema in (
        ("a", schemas.QUOTES),
        ("b", schema_without_vega),
        ("c", schemas.QUOTES),
    ):
        write_parquet(
            Path(warehouse.raw_quotes, f"{name}.parquet"),
            with_ingest_seq(make_call_put_pair()),
            schema,
        )
    with pytest.raises(ValueError, match=r"b\.parquet.*lacks the column\(s\) vega"):
        curve_build.build_curves(warehouse)
    assert parquet_mtimes(warehouse.path("curated")) == mtimes_before


def test_failed_stage_preserves_earlier_outputs(spark, warehouse):
    with stopped_at(DatedTable, "replace", call=3):
        curve_build.build_curves(
            warehouse, quotes=make_quotes_df(spark, make_call_put_pair())
        )
    assert [warehouse.curve_table(name).read().count() for name in CURVE_TABLES] == [
        1,
        1,
        0,
        0,
    ]


def test_resumed_incremental_update_matches_full_rebuild(spark, warehouse):
    initial_rows = with_ingest_seq(
        make_call_put_pair(stocks_id=1)
        + make_call_put_pair(stocks_id=2)
        + make_call_put_pair(stocks_id=3)
    )
    invalid_duplicate = make_quote(stocks_id=3, vega=0.0, ingest_seq=-1)
    all_rows = with_ingest_seq(
        [
            *initial_rows,
            invalid_duplicate,
            *make_call_put_pair(stocks_id=2, price_strike=105.0),
            *make_call_put_pair(stocks_id=4),
        ]
    )
    quotes = make_quotes_df(spark, all_rows)
    late_quotes = make_quotes_df(spark, all_rows[len(initial_rows) :])
    curve_build.build_curves(warehouse, quotes=make_quotes_df(spark, initial_rows))
    with stopped_at(DatedTable, "_publish", call=2):
        curve_build.update_curves(warehouse, quotes, late_quotes)
    updated = curve_build.update_curves(warehouse, quotes, late_quotes)
    assert values(updated, "stocks_id", "action") == [
        (1, "kept"),
        (2, "refreshed"),
        (4, "inserted"),
    ]

    # Omit the unaffected curve's quotes: it stays unchanged only if the update does not recompute it.
    curve_build.update_curves(warehouse, quotes.where("stocks_id <> 1"), late_quotes)
    rebuilt_warehouse = Warehouse.temporary(spark)
    curve_build.build_curves(rebuilt_warehouse, quotes=quotes)
    for name in CURVE_TABLES:
        assert_same_rows(
            warehouse.curve_table(name).read(),
            rebuilt_warehouse.curve_table(name).read(),
        )


def test_write_audit_matches_quality_checks_without_extra_jobs(
    spark, warehouse, monkeypatch
):
    relaxed_thresholds = PairThresholds(ivol_mid=(0, 99), dte=(0, 9999))
    monkeypatch.setitem(
        curve_build.STAGES,
        "pairs",
        (lambda quotes: option_pairs(quotes, relaxed_thresholds), ("quotes",)),
    )
    quotes = make_quotes_df(
        spark,
        make_pair_in_year(2020, iv=7.0)
        + make_pair_in_year(2021, iv=8.0, dte=900)
        + make_pair_in_year(2022),
    )
    n_jobs = count_jobs(
        spark, lambda: curve_build.build_table(warehouse, "pairs", quotes=quotes)
    )
    assert n_jobs == count_jobs(
        spark,
        lambda: warehouse.curve_table("pairs").replace(
            option_pairs(quotes, relaxed_thresholds)
        ),
    )

    audits = curve_build.read_write_audits(warehouse)
    checks = curve_build.check_curves(warehouse)
    assert values(audits.where("n_breaches > 0"), "rule", "n_breaches") == [
        ("dte", 1),
        ("ivol_mid", 2),
    ]
    assert_same_rows(audits.where("rule <> 'null_key'"), checks.where("rule <> 'key'"))


def test_check_curves_raises_on_schema_mismatch(warehouse):
    write_parquet(
        Path(warehouse.curve_table("atm").folder(date(2020, 1, 1)), "part.parquet"),
        [],
        schemas.SMILE_SLOPE,
    )
    with pytest.raises(ValueError, match="are declared"):
        curve_build.check_curves(warehouse)


def test_rejected_quotes_are_stored_with_their_outcome(spark, warehouse):
    curve_build.build_rejection_funnel(
        warehouse, make_quotes_df(spark, [*make_call_put_pair(), make_quote(iv=0.9)])
    )
    assert values(
        spark.read.parquet(warehouse.path("rejected", "quotes")), "iv", "outcome"
    ) == [(0.9, "repeat")]


def test_options_pipeline_resumes_from_first_incomplete_stage(spark, warehouse):
    quotes = [
        row
        for stocks_id in (3, 1, 2)
        for year in (2021, 2020)
        for row in make_pair_in_year(year, stocks_id=stocks_id)
    ]
    args = make_quotes_df(spark, quotes), make_tickers_df(spark, "AAA"), 2020, 2021
    with stopped_at(curve_build, "build_table", call=2):
        end_to_end.backfill_to_maturities(warehouse, *args)
    completed_mtimes = parquet_mtimes(warehouse.root)
    assert end_to_end.backfill_to_maturities(warehouse, *args).count() == 6
    assert completed_mtimes.items() < parquet_mtimes(warehouse.root).items()

    maturity_rows = [
        row
        for path in sorted(parquet_mtimes(warehouse.path("matrix")))
        for row in pq.read_table(path).to_pylist()
    ]
    keys = [(row["c_date"], row["stocks_id"]) for row in maturity_rows]
    assert len(keys) == 6 and keys == sorted(keys)
    assert curve_build.publish_maturities(warehouse, whole_years(2021)).count() == 3
