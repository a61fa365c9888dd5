"""Shuffle small records as packed Arrow batches, with a bounded number of batches per task at any scale.

Using one Spark row per record would dominate the cost. Sending a batch from every sender to every address works for
small inputs, but the batch count grows quadratically. Instead, each sender targets at most ``fan_out`` nodes (the
``station`` column), which partition their records by the next address digit and forward them, as in a butterfly network.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from volmill.llm.arrays import is_new, stable_argsort

MAX_FAN_OUT = 256
SIZE_BYTES = 8
PACKED_BATCH_SCHEMA = "station long, parcel binary"


def n_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, key_col: str) -> GroupedData:
    """Group by a zero-based integer key, partitioned round-robin. Hash partitioning would double some tasks' load."""
    keyed = df.withColumn(key_col, F.col(key_col).cast("int"))
    return keyed.repartitionById(n_partitions(df), key_col).groupBy(key_col)


@dataclass(frozen=True)
class PackedShuffle:
    """A multi-hop shuffle for records whose ``schema`` has an ``address`` column with values below ``n_addresses``.

    Set ``codec`` to compress the packed batches when Spark's own compression is ineffective on the records.
    """

    schema: pa.Schema
    n_addresses: int
    fan_out: int = MAX_FAN_OUT
    codec: str | None = None

    def _wrapped(self, records: pa.RecordBatch) -> bytes:
        serialized = records.serialize()
        if self.codec is None:
            return serialized.to_pybytes()
        return len(serialized).to_bytes(SIZE_BYTES) + pa.compress(
            serialized, self.codec, asbytes=True
        )

    def _unwrapped(self, payload: bytes) -> pa.RecordBatch:
        if self.codec is not None:
            payload = pa.decompress(
                payload[SIZE_BYTES:], int.from_bytes(payload[:SIZE_BYTES]), self.codec
            )
        return pa.ipc.read_record_batch(payload, self.schema)

    def _spans(self) -> list[int]:
        """Return, for each hop, the number of addresses that a receiving node covers."""
        n_hops = next(
            hops for hops in count(1) if self.fan_out**hops >= self.n_addresses
        )
        radix = next(
            candidate for candidate in count(1) if candidate**n_hops >= self.n_addresses
        )
        return [radix**remaining_hops for remaining_hops in reversed(range(n_hops))]

    def _parcels(self, records: pa.Table, sender_id: int, span: int) -> pa.Table:
        prefixes = records["address"].to_numpy() // span
        order = stable_argsort(prefixes).astype(np.int32)
        starts = np.flatnonzero(is_new(prefixes[order]))
        typed = records.select(self.schema.names).cast(self.schema)
        batch = pa.record_batch(
            [column.combine_chunks() for column in typed.columns], self.schema
        )
        payloads = [
            self._wrapped(batch.take(indices))
            for indices in np.split(order, starts)[1:]
        ]
        node_ids = prefixes[order[starts]].astype(np.int64) * span + sender_id % span
        # Otherwise Arrow's pool retains this block's memory on top of what NumPy allocates for the next block.
        pa.default_memory_pool().release_unused()
        return pa.table(
            {"station": node_ids, "parcel": pa.array(payloads, pa.binary())}
        )

    def send(self, records: pa.Table, sender_id: int) -> pa.Table:
        """Pack records into ``PACKED_BATCH_SCHEMA`` rows. The sender id spreads senders across nodes."""
        return self._parcels(records, sender_id, self._spans()[0])

    def open(self, packed: pa.Table) -> pa.Table:
        """Unpack the records from ``PACKED_BATCH_SCHEMA`` rows."""
        batches = [self._unwrapped(payload.as_py()) for payload in packed["parcel"]]
        return pa.Table.from_batches(batches, self.schema).combine_chunks()

    def deliver(
        self,
        packed: DataFrame,
        combine: Callable[[pa.Table], pa.Table] = lambda table: table,
    ) -> DataFrame:
        """Forward packed batches until ``station`` equals their address. Intermediate nodes may ``combine`` records."""

        def shuffle_hop(df: DataFrame, span: int) -> DataFrame:
            def forward(key: tuple[pa.Scalar, ...], received: pa.Table) -> pa.Table:
                return self._parcels(combine(self.open(received)), key[0].as_py(), span)

            return group_round_robin(df, "station").applyInArrow(
                forward, PACKED_BATCH_SCHEMA
            )

        for span in self._spans()[1:]:
            packed = shuffle_hop(packed, span)
        return packed
