"""Sharding using a Feistel permutation of the row numbers."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    sort_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)
from volmill.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1025])
def test_permutation_is_a_bijection_with_an_inverse(spark, size):
    feistel = FeistelPermutation(size, seed=3)
    permuted = spark.range(size).withColumn("position", feistel.position(F.col("id")))
    row_numbers, positions, recovered = zip(
        *collect_sorted(
            permuted, "id", "position", feistel.row_number(F.col("position"))
        )
    )
    assert sorted(positions) == list(range(size))
    assert recovered == row_numbers


def test_permutation_supports_trillions_of_rows(spark):
    feistel = FeistelPermutation(7 * 10**12 + 1)
    permuted = spark.range(feistel.size - 500, feistel.size).withColumn(
        "position", feistel.position(F.col("id"))
    )
    is_valid = F.col("position").between(0, feistel.size - 1) & (
        feistel.row_number(F.col("position")) == F.col("id")
    )
    assert permuted.where(is_valid).count() == 500


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(spark):
    docs = documents(spark, [(7 * i - 50, f"text {i}") for i in range(1003)])
    layout = collect_sorted(
        assign_shards(docs, 8), "doc_id", "row_number", "slot", "shard"
    )
    assert [row[1] for row in layout] == list(range(1003))
    assert sorted(row[2:] for row in layout) == [
        divmod(position, 8) for position in range(1003)
    ]
    assert abs(np.corrcoef(np.array(layout).T)[0, 2:]).max() < 0.12
    assert (
        collect_sorted(
            assign_shards(docs.repartition(7), 8),
            "doc_id",
            "row_number",
            "slot",
            "shard",
        )
        == layout
    )
    assert (
        collect_sorted(
            assign_shards(docs, 8, seed=1), "doc_id", "row_number", "slot", "shard"
        )
        != layout
    )


def test_edge_case_rows_get_unique_slots(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (None, "c"),
        (4, random_text(1, 200_000)),
    ]
    sharded = assign_shards(with_clashing_columns(documents(spark, rows)), 3)
    assert collect_sorted(sharded, "doc_id", "text", "row", "`a.b`") == sort_rows(
        (*row, "mine", "mine") for row in rows
    )
    assert collect_sorted(sharded, "slot", "shard") == [
        divmod(position, 3) for position in range(7)
    ]
    assert collect_sorted(sharded, "row_number", "doc_id")[-1] == (6, None)


def test_rows_differing_only_by_source_get_same_slots_regardless_of_input_order(spark):
    rows = [(1, "same", f"source {i}") for i in range(12)]
    forward, backward = (
        collect_sorted(assign_shards(documents(spark, input_rows), 3), "*")
        for input_rows in (rows, rows[::-1])
    )
    assert forward == backward


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, [(i, str(i)) for i in range(100)]), 4),
        str(tmp_path / "out"),
    )
    for shard in range(4):
        part_files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(25))


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()
