"""Deterministically shuffle a corpus into shards whose row counts differ by at most one.

Documents are numbered in ``doc_id`` order. A keyed Feistel permutation maps each row number to a position, and
dividing by the shard count gives the slot and shard. Both directions are pure arithmetic, so a reader can look up
the document in any slot, or resume from any slot, without an index.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volmill.llm.columns import id_or_max, let, unpack_row, wrapped
from volmill.sources.scratch import materialize

# monotonically_increasing_id() stores the partition id in the upper bits and the row index in this many lower bits.
ROW_BITS = 33


def _divmod(dividend: Column, divisor: int) -> tuple[Column, Column]:
    return F.call_function("div", dividend, F.lit(divisor)), dividend % divisor


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``, implemented as column expressions.

    The network permutes the smallest square domain containing them (Black and Rogaway, "Ciphers with Arbitrary Finite
    Domains", 2002). It is reapplied to an out-of-range result until the result is in range; this cycle walking is
    needed for about ``2 / sqrt(size)`` of the inputs.
    """

    size: int
    seed: int = 0
    n_steps: int = 8

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _noise(self, round_number: Column, half: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_number, half),
            F.lit(self._side),
        )

    def _encrypt(self, value: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            left, right = _divmod(state, self._side)
            return (
                right * self._side
                + (left + self._noise(round_number, right)) % self._side
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(self.n_steps)), value, apply_round
        )

    def _decrypt(self, value: Column) -> Column:
        def invert_round(state: Column, round_number: Column) -> Column:
            right, mixed = _divmod(state, self._side)
            return (
                F.pmod(mixed - self._noise(round_number, right), F.lit(self._side))
                * self._side
                + right
            )

        return F.aggregate(
            F.sequence(F.lit(self.n_steps), F.lit(1)), value, invert_round
        )

    def _walk(self, value: Column, permute: Callable[[Column], Column]) -> Column:
        # Cycle walking visits each out-of-range value at most once, so it terminates within this many extra steps.
        max_steps = F.lit(self._side**2 - self.size)

        def cycle_walk(initial: Column) -> Column:
            result = F.aggregate(
                F.array_repeat(initial, max_steps),
                initial,
                lambda acc, _: F.when(acc < self.size, acc).otherwise(permute(acc)),
            )
            return F.when(initial < self.size, initial).otherwise(result)

        return let(permute(value.cast("long")), cycle_walk)

    def position(self, row_number: Column) -> Column:
        """Map a row number to its shuffled position."""
        return self._walk(row_number, self._encrypt)

    def row_number(self, position: Column) -> Column:
        """Map a shuffled position (``slot * n_shards + shard``) back to its row number."""
        return self._walk(position, self._decrypt)


def _assign_row_numbers(docs: DataFrame, ties: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the row structs with a zero-based ``row_number``, and the row count. Collects one count per partition."""
    sort_keys = ["id", "content", "origin"]
    tiebreak_hashes = F.array(
        [F.xxhash64(name) for name in ties if name in docs.columns]
    ).cast("array<long>")
    keyed = docs.select(wrapped(), id_or_max(), tiebreak_hashes, F.spark_partition_id())
    ordered = (
        keyed.toDF("row", *sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    indexed = materialize(
        ordered.select("row", F.monotonically_increasing_id().alias("serial"))
    )
    indexed = indexed.withColumn("range", F.shiftright("serial", ROW_BITS))

    counts = dict(indexed.groupBy("range").count().collect())
    offsets = itertools.accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[int(range)]"
    )
    return indexed.select(
        "row", (partition_offset + F.col("serial") % 2**ROW_BITS).alias("row_number")
    ), sum(counts.values())


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    ties: Sequence[str] = ("text", "source"),
) -> DataFrame:
    """Add each document's ``row_number``, ``shard`` and ``slot`` within the shard, all zero-based and contiguous.

    The result depends on the seed and the documents, not on input order or partitioning. Every row gets its own slot,
    including duplicates and rows without text. Ties between equal ids are broken by hashes of the ``ties`` columns
    that are present, and null ids sort last. Entire rows are shuffled, regardless of text length.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    numbered, n_rows = _assign_row_numbers(docs, ties)
    shuffled = numbered.withColumn(
        "position", FeistelPermutation(n_rows, seed).position(F.col("row_number"))
    )
    slot, shard = _divmod(F.col("position"), n_shards)
    return unpack_row(
        shuffled, row_number=F.col("row_number"), shard=shard.cast("int"), slot=slot
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write documents to a new directory partitioned by shard. Multiple tasks write each shard; its files sort by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
