"""Tests for streaming jobs with late data, out-of-order batches and failures between a write and its checkpoint."""

import random
import re
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    bar,
    make_bars_df,
    make_call_put_pair,
    make_holidays_df,
    with_ingest_seq,
    make_quote,
    make_quotes_df,
    corrupt_data_pages,
    table,
    make_tickers_df,
    write_parquet,
)
from tests.support import assert_same_rows, parquet_mtimes, stopped_at, values
from volmill import schemas
from volmill.operators.bars import normalize_bars
from volmill.operators.calendar import trading_days
from volmill.operators.realized import realized_vol
from volmill.sources.tables import MAX_WRITES_PER_DAY
from volmill.streaming.bars import ActivityRuns, BarIngest, BucketCloses, RealizedVol
from volmill.streaming.quotes import (
    CurveHeaders,
    FirstCopies,
    LoadCoverage,
    OptionPairs,
)
from volmill.streaming.runner import filter_batch_key_range


@pytest.fixture
def deliver(tmp_path):
    """Run a job on one new input file, failing it after the batch is written to force a replay."""
    input_dir = tmp_path / "inbox"

    def run_with_replay(job, rows):
        write_parquet(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            rows,
            job.input_schema,
        )
        with stopped_at(job, "store", after=True):
            job.catch_up(str(input_dir))
        job.catch_up(str(input_dir))
        return job.result()

    return run_with_replay


def test_deduplicates_quotes_across_restarts(warehouse, deliver):
    first_batch = [
        make_quote(ingest_seq=2),
        make_quote(ingest_seq=1),
        make_quote(ingest_seq=3, c_date=None),
    ]
    assert values(deliver(FirstCopies(warehouse), first_batch), "ingest_seq") == [1, 3]
    second_batch = [
        make_quote(ingest_seq=4),
        make_quote(ingest_seq=5, c_date=None),
        make_quote(ingest_seq=6, c_date=date(1999, 1, 4)),
    ]
    assert values(deliver(FirstCopies(warehouse), second_batch), "ingest_seq") == [
        1,
        3,
        6,
    ]


def test_valid_pair_is_emitted_once_and_rejected_pair_stays_rejected(
    warehouse, deliver
):
    unpaired_calls = [make_quote(), make_quote(stocks_id=2, vega=0.0)]
    quotes = with_ingest_seq(
        unpaired_calls
        + make_call_put_pair(iv=0.75)
        + make_call_put_pair(stocks_id=2)
        + make_call_put_pair()
    )
    assert deliver(OptionPairs(warehouse), quotes[:2]).isEmpty()
    for batch in (quotes[2:6], quotes[6:]):
        assert values(
            deliver(OptionPairs(warehouse), batch), "stocks_id", "iv_c", "iv_p"
        ) == [(1, 0.25, 0.75)]
    assert values(
        OptionPairs(warehouse).pairs.read([date(2024, 1, 2)]), "batch_id"
    ) == [1]


def test_late_duplicate_with_lower_ingest_seq_updates_or_deletes_header(
    warehouse, deliver
):
    initial_quotes = with_ingest_seq(
        [
            row
            for stocks_id in (1, 2, 3)
            for row in make_call_put_pair(stocks_id=stocks_id)
        ]
    )
    assert deliver(CurveHeaders(warehouse), initial_quotes).count() == 3
    late_quotes = [
        make_quote(stocks_id=2, iv=0.75, ingest_seq=-1),
        make_quote(stocks_id=3, vega=0.0, ingest_seq=-2),
    ]
    assert values(
        deliver(CurveHeaders(warehouse), late_quotes), "stocks_id", "iv_atm"
    ) == [(1, 0.25), (2, 0.5)]
    assert (
        deliver(CurveHeaders(warehouse), [make_quote(ingest_seq=9, iv=None)]).count()
        == 2
    )


def test_late_row_does_not_rewrite_other_date_partitions_in_month(spark, warehouse):
    headers_job = CurveHeaders(warehouse)
    vol_job = RealizedVol(warehouse)
    days = [date(2024, 1, 2), date(2024, 1, 3)]

    def store_batch(batch_id, *batch_days):
        quotes = [
            row
            for day in batch_days
            for row in make_call_put_pair(c_date=day, price_strike=100.0 + batch_id)
        ]
        headers_job.store(make_quotes_df(spark, quotes), batch_id)
        bars = [bar(f"{day}T10:0{batch_id}", 1.0) for day in batch_days]
        vol_job.store(vol_job.prepare(make_bars_df(spark, bars)), batch_id)
        return {
            path: mtime
            for path, mtime in parquet_mtimes(warehouse.root).items()
            if f"={days[1]}" in str(path)
        }

    mtimes_before = store_batch(0, *days)
    assert len(mtimes_before) == 4 and store_batch(1, days[0]) == mtimes_before
    assert values(vol_job.result().where("k = 1"), "n_buckets") == [1, 2]


@pytest.mark.parametrize(
    "kind, results",
    [(RealizedVol, "daily"), (BucketCloses, "buckets"), (ActivityRuns, "runs")],
)
def test_late_bar_rewrites_one_key_bucket_in_date_partition(
    spark, warehouse, kind, results
):
    job = kind(warehouse)
    job.store(
        job.prepare(
            make_bars_df(
                spark, [bar("2025-01-06T10:00", 1.0, ticker) for ticker in "ABCDEFGH"]
            )
        ),
        0,
    )
    mtimes_before = parquet_mtimes(getattr(job, results).path)
    n_rows = job.result().count()
    job.store(job.prepare(make_bars_df(spark, [bar("2025-01-06T10:01", 2.0, "A")])), 1)
    assert (
        len(mtimes_before) > 1
        and len(
            mtimes_before.items() - parquet_mtimes(getattr(job, results).path).items()
        )
        == 1
    )
    assert job.result().count() == n_rows


def test_key_bucket_count_persists_across_restarts(warehouse, monkeypatch):
    initial_n_buckets = CurveHeaders(warehouse).headers.n_buckets
    monkeypatch.setattr("volmill.streaming.runner.CORES_PER_KEY_BUCKET", 1)
    assert CurveHeaders(warehouse).headers.n_buckets == initial_n_buckets


def test_batch_key_range_is_pushed_down_to_sorted_partition(spark, warehouse, capsys):
    def make_batch_df(*stocks_ids):
        return make_quotes_df(
            spark, [make_quote(stocks_id=stocks_id) for stocks_id in stocks_ids]
        )

    job = FirstCopies(warehouse)
    job.store(make_batch_df(5, 1, None, 4, 2, 3), 0)
    (path,) = parquet_mtimes(job.quotes.path)
    assert pq.ParquetFile(path).read()["stocks_id"].to_pylist() == [None, 1, 2, 3, 4, 5]

    filtered_df = filter_batch_key_range(
        job.quotes.read(), make_batch_df(3, 2), "stocks_id"
    )
    filtered_df.explain("formatted")
    assert (
        "LessThanOrEqual(stocks_id,3)"
        in re.search("PushedFilters: (.*)", capsys.readouterr().out)[1]
    )
    assert values(filtered_df, "stocks_id") == [None, 2, 3]

    job.store(make_batch_df(None), 1)
    job.store(make_batch_df(5, 6), 2)
    assert values(job.result(), "stocks_id") == [None, 1, 2, 3, 4, 5, 6]


def test_partition_file_count_stays_bounded_across_batches(spark, warehouse):
    quotes_table = FirstCopies(warehouse).quotes
    days = [make_quote()["c_date"]]
    for batch_id in range(50):
        quotes_table.begin(batch_id, days)
        quotes_table.add(make_quotes_df(spark, [make_quote()]), batch_id, days)
        assert len(parquet_mtimes(quotes_table.path)) <= MAX_WRITES_PER_DAY
    assert values(quotes_table.read(), "batch_id") == list(range(50))


def test_coverage_counts_replayed_batch_once(warehouse, deliver):
    deliver(
        LoadCoverage(warehouse), [make_quote(), make_quote(c_date=date(2006, 12, 29))]
    )
    coverage_df = deliver(
        LoadCoverage(warehouse),
        [make_quote(c_date=date(2023, 12, 24)), make_quote(stocks_id=None)],
    )
    assert values(coverage_df, "stocks_id", "n", "max_delay_days") == [
        (None, 1, 1),
        (1, 2, 10),
    ]


def test_late_bars_update_realized_vol_for_their_event_date(spark, warehouse, deliver):
    initial_bars = [
        bar("2025-03-03T10:00", 100.0),
        bar("2025-01-06T10:00", 100.0),
        bar("2025-01-06T10:00", 9.0, "BBB"),
    ]
    late_bars = [bar("2025-01-06T10:00", 101.0), bar("2025-01-06T09:45", 90.0)]
    deliver(RealizedVol(warehouse), initial_bars)
    expected_df = realized_vol(
        normalize_bars(make_bars_df(spark, initial_bars + late_bars))
    )
    assert_same_rows(deliver(RealizedVol(warehouse), late_bars), expected_df)


def test_in_order_batches_do_not_reread_earlier_closes(spark, warehouse):
    job = RealizedVol(warehouse)
    rng = random.Random(4)
    timestamps = [
        f"2025-01-06T10:{second // 60:02d}:{second % 60:02d}"
        for second in range(0, 3600, 20)
    ]
    bars = [
        bar(timestamp, rng.choice([None, 0.0, *range(90, 110)]), rng.choice("AAB"))
        for timestamp in timestamps
    ]
    for batch_id, (start, end) in enumerate(pairwise([0, 1, 2, 41, 43, 88, len(bars)])):
        job.store(job.prepare(make_bars_df(spark, bars[start:end])), batch_id)
        for path in parquet_mtimes(job.closes.path):
            # Leave only the Parquet footers readable; a batch needs them to find the file it just wrote.
            corrupt_data_pages(path)
            path.with_name(f".{path.name}.crc").write_bytes(b"")
    assert_same_rows(
        job.result(), realized_vol(normalize_bars(make_bars_df(spark, bars)))
    )


def test_bucket_counts_are_idempotent_on_replay(warehouse, deliver):
    deliver(
        BucketCloses(warehouse),
        [bar("2025-01-06T10:03", None), bar("2025-01-06T10:05", 5.0)],
    )
    buckets_df = deliver(
        BucketCloses(warehouse),
        [bar("2025-01-06T10:03", 2.0), bar("2025-01-06T10:01", 9.0)],
    )
    assert values(buckets_df, "close_k", "n_bars") == [(2.0, 3), (5.0, 1)]


def test_late_bar_merges_activity_runs_across_month_boundary(warehouse, deliver):
    initial_bars = [
        bar("2025-01-31T23:50", 1.0),
        bar("2025-02-01T00:15", 1.0),
        bar("2025-03-03T10:00", 1.0, "BBB"),
    ]
    assert values(deliver(ActivityRuns(warehouse), initial_bars), "n_bars") == [1, 1, 1]
    march_mtimes = parquet_mtimes(ActivityRuns(warehouse).runs.folder(date(2025, 3, 3)))
    assert values(
        deliver(ActivityRuns(warehouse), [bar("2025-02-01T00:02", 1.0)]), "n_bars"
    ) == [1, 3]
    assert values(
        deliver(ActivityRuns(warehouse), [bar("2025-01-31T23:40", 1.0)]), "n_bars"
    ) == [1, 4]
    assert (
        march_mtimes and march_mtimes.items() < parquet_mtimes(warehouse.root).items()
    )


def test_bar_ingest_keeps_duplicate_lines_and_writes_each_exactly_once(
    spark, warehouse, deliver
):
    object_key = "2025/01/2025-01-06.csv.gz"
    day = date(2025, 1, 6)
    listing_df = table(
        spark,
        [{"object_key": object_key, "header_line": "close,ticker"}],
        schemas.BAR_FILES,
    )
    job = BarIngest(
        warehouse,
        listing_df,
        make_tickers_df(spark, "AAA"),
        trading_days(make_holidays_df(spark), day, day),
    )
    lines = [
        {"object_key": object_key, "line_text": text}
        for text in ("1,aaa", "1,aaa", "1,ZZZ", None)
    ]
    deliver(job, lines)
    assert values(deliver(job, lines[:1]), "ticker", "close") == [("AAA", 1.0)] * 3
    assert values(job.rejected.read(), "object_key", "line_text") == [
        (object_key, None)
    ]


def test_running_query_processes_new_input_files(warehouse, tmp_path):
    job = FirstCopies(warehouse)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(str(input_dir), every="0 seconds", max_files_per_batch=1)
    try:
        for seq in (1, 2):
            staged_path = write_parquet(
                tmp_path / "next",
                [make_quote(ingest_seq=seq, stocks_id=seq)],
                job.input_schema,
            )
            Path(staged_path).rename(input_dir / f"{seq}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "ingest_seq") == [1, 2]
