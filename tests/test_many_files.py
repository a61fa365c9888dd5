"""Tests that directories with one file per symbol need no per-file task or listing. Symbols are synthetic."""

import uuid
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.builders import make_call_put_pair, make_quotes_df, table, make_tickers_df
from volmill.operators import gathering
from volmill.plans import quote_ingest
from volmill.sources import files, footers, pull_outputs, scans
from volmill.sources.warehouse import Warehouse

SYMBOLS = [f"S{number}" for number in range(40)]


@pytest.fixture
def plain(spark):
    """Create a session with Spark's default file listing parallelism."""
    session = spark.newSession()
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    return session


@pytest.fixture(scope="module")
def landed_root(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("landed")))
    quotes = [
        row
        for stocks_id, symbol in enumerate(SYMBOLS)
        for row in make_call_put_pair(symbol=symbol, stocks_id=stocks_id)
    ]
    quote_ingest.backfill_quotes(
        warehouse,
        make_quotes_df(spark, quotes),
        make_tickers_df(spark, *SYMBOLS),
        2024,
        2024,
    )
    return warehouse.root


def measure_max_stage_tasks(spark, action):
    """Run an action and return its result and the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return result, max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def test_listing_backfilled_symbols_uses_one_task_per_core(plain, landed_root):
    warehouse = Warehouse(plain, landed_root)
    quotes, n_tasks = measure_max_stage_tasks(
        plain, lambda: quote_ingest.backfilled_quotes(warehouse, 2024, 2024)
    )
    assert n_tasks == plain.sparkContext.defaultParallelism
    assert quotes.count() == 2 * len(SYMBOLS)


def test_listing_and_opening_raw_files_uses_one_task_per_core(plain, landed_root):
    raw_dir = Warehouse(plain, landed_root).raw_quotes
    n_cores = plain.sparkContext.defaultParallelism
    raw_files, n_tasks = measure_max_stage_tasks(
        plain, lambda: scans.parquet_files(plain, raw_dir)
    )
    assert (len(raw_files), n_tasks) == (len(SYMBOLS), n_cores)
    paths = files.glob_paths(plain, f"{raw_dir}/*/*/*.parquet")
    quotes, n_tasks = measure_max_stage_tasks(
        plain, lambda: scans.read_same_schema_files(plain, paths)
    )
    assert (quotes.count(), n_tasks) == (2 * len(SYMBOLS), n_cores)


def test_reading_footers_uses_one_task_per_core(plain, landed_root):
    plain.conf.set("spark.sql.shuffle.partitions", 200)
    raw_files = scans.parquet_files(plain, Warehouse(plain, landed_root).raw_quotes)
    footers_df = footers.read_footers(raw_files, raw_files.listing())
    assert footers_df.rdd.getNumPartitions() == plain.sparkContext.defaultParallelism
    assert [row.n_rows for row in footers_df.collect()] == [2] * len(SYMBOLS)


def test_backfill_writes_one_file_per_symbol(landed_root):
    assert len(list(Path(landed_root).glob("raw/quotes/*/symbol=*/*"))) == len(SYMBOLS)


@pytest.mark.parametrize("is_crowded", [False, True])
def test_backfill_rebalances_year_only_on_data_skew(
    spark, warehouse, monkeypatch, is_crowded
):
    monkeypatch.setattr(gathering, "TASK_ROWS", 5 if is_crowded else 6)
    source = make_quotes_df(
        spark, make_call_put_pair() * 3 + make_call_put_pair(symbol="B/B", stocks_id=2)
    )
    with mock.patch.object(
        pull_outputs, "write_folders", wraps=pull_outputs.write_folders
    ) as write_folders_spy:
        quote_ingest.backfill_quotes(
            warehouse, source, make_tickers_df(spark, "AAA", "B/B"), 2024, 2024
        )
    assert write_folders_spy.called == is_crowded
    backfilled = quote_ingest.backfilled_quotes(warehouse, 2024, 2024).collect()
    assert sorted((row.ingest_seq, row.symbol) for row in backfilled) == [
        (1, "AAA"),
        (2, "AAA"),
        (7, "B/B"),
        (8, "B/B"),
    ]


def test_corrupt_parquet_page_fails_checksum_verification(spark, warehouse):
    quote_ingest.backfill_quotes(
        warehouse,
        make_quotes_df(spark, make_call_put_pair()),
        make_tickers_df(spark, "AAA"),
        2024,
        2024,
    )
    (path,) = Path(warehouse.raw_quotes).rglob("*.parquet")
    chunk = pq.ParquetFile(path).metadata.row_group(0).column(0)
    content = bytearray(path.read_bytes())
    # Simulate corruption by flipping one bit in the last byte of the first column chunk.
    content[
        (chunk.dictionary_page_offset or chunk.data_page_offset)
        + chunk.total_compressed_size
        - 1
    ] ^= 1
    path.write_bytes(content)
    for quotes in quote_ingest.backfilled_quotes(
        warehouse, 2024, 2024
    ), scans.read_same_schema_files(spark, [str(path)]):
        with pytest.raises(Exception, match="(?i)checksum"):
            quotes.collect()
