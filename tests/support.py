"""Test helpers for comparing results, running reference SQL in DuckDB and simulating job crashes."""

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from volmill.queries import sql_statement
from volmill.sources.datasets import INPUT_TABLES, table_path


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        conn.read_parquet(table_path(data_dir, name)).create_view(name)
    return conn


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL statement against the input tables in DuckDB and return the result."""
    with open_tables(data_dir) as conn:
        return conn.sql(sql_statement(name)).to_arrow_table()


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-12
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=atol,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, as scalars for one column or tuples for several."""
    sorted_rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]


def parquet_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map each Parquet file under a folder to its modification time, to detect rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    }


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash just before (or ``after``) the given call of a function and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        should_crash = next(call_counter) == call
        result = original(*args, **kwargs) if after or not should_crash else None
        if should_crash:
            raise SimulatedCrash("stopped by the test")
        return result

    with mock.patch.object(owner, name, inject_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
