"""Corpus-wide counting of hashed keys, for workloads with hundreds of keys per document.

Documents are hash-partitioned into blocks of a few megabytes, and keys into the same number of buckets. The two
exchange records through a ``PackedShuffle``. Counts are pre-aggregated per block, so even a key that occurs in
every document causes no skew.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volmill.llm.arrays import is_new, stable_argsort
from volmill.llm.relay import (
    MAX_FAN_OUT,
    PACKED_BATCH_SCHEMA,
    PackedShuffle,
    group_round_robin,
    n_partitions,
)

BLOCK_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 64
# Long texts are split at this granularity so that segments fill blocks evenly and Parquet pages stay small.
SEGMENTS_PER_BLOCK = 32

COUNT_REQUEST_SCHEMA = pa.schema(
    {
        "address": pa.uint32(),
        "block": pa.uint32(),
        "tag": pa.uint32(),
        "count": pa.uint16(),
    }
)
COUNT_RESPONSE_SCHEMA = pa.schema(
    {
        "address": pa.uint32(),
        "bucket": pa.uint32(),
        "tag": pa.uint32(),
        "count": pa.uint32(),
    }
)


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of uniform 64-bit keys with a bucket id. The low 32 bits are the tag within the bucket."""
    return ((keys >> 32) * n_buckets) >> 32 << 32 | keys & 0xFFFFFFFF


def _saturating_cast(counts: np.ndarray, dtype: type) -> np.ndarray:
    return np.minimum(counts, np.iinfo(dtype).max).astype(dtype)


def _aggregate_bucket_counts(requests: pa.Table) -> pa.Table:
    """Sum one bucket's counts by tag and return the totals above one, addressed to the requesting blocks."""
    tags = requests["tag"].to_numpy()
    order = stable_argsort(tags)
    group_ids = np.cumsum(is_new(tags[order])) - 1
    totals = _saturating_cast(
        np.bincount(group_ids, requests["count"].to_numpy()[order]), np.uint32
    )[group_ids]
    repeated = requests.select(["block", "address", "tag"]).take(order[totals > 1])
    return pa.table(
        [*repeated.columns, totals[totals > 1]], schema=COUNT_RESPONSE_SCHEMA
    )


def corpus_counts(keys: np.ndarray, packed: pa.Table, n_buckets: int) -> np.ndarray:
    """Look up the corpus-wide count of each key in a block, given that block's rows from ``Blocks.count_keys``.

    Keys that collide on bucket and tag share a count. Counts may therefore rarely be too high, but are never too
    low, and a key has the same count in every block.
    """
    if not packed.num_rows:
        return np.ones(len(keys), np.uint32)
    responses = PackedShuffle(COUNT_RESPONSE_SCHEMA, n_buckets).open(packed)
    lookup_keys = assign_buckets(keys, n_buckets)
    response_keys = (
        responses["bucket"].to_numpy().astype(np.uint64) << 32
        | responses["tag"].to_numpy()
    )
    order = np.argsort(response_keys)
    match_idx = order[
        np.minimum(
            np.searchsorted(response_keys[order], lookup_keys), len(response_keys) - 1
        )
    ]
    return np.where(
        response_keys[match_idx] == lookup_keys,
        responses["count"].to_numpy()[match_idx],
        1,
    )


@dataclass(frozen=True)
class Blocks:
    """Documents with binary ``text``, partitioned into ``count`` blocks. ``longest`` is the maximum text size in bytes.

    All passes within a query reuse the same shuffle of the texts.
    """

    rows: DataFrame
    count: int
    longest: int
    fan_out: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        key_cols: Sequence[str],
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = MAX_FAN_OUT,
    ) -> "Blocks":
        """Measure the corpus and hash it on ``key_cols`` into small blocks, at least one per partition."""
        texts = docs.withColumn("text", F.col("text").cast("binary"))
        size = F.octet_length("text").cast("long")
        n_bytes, longest = (
            value or 0
            for value in texts.agg(
                F.sum(size + ROW_OVERHEAD_BYTES), F.max(size)
            ).first()
        )
        n_blocks = max(-(-n_bytes // block_bytes), n_partitions(docs))
        return cls(
            texts.withColumn("block", F.pmod(F.xxhash64(*key_cols), F.lit(n_blocks))),
            n_blocks,
            longest,
            fan_out,
        )

    def relay(self, schema: pa.Schema, codec: str | None = None) -> PackedShuffle:
        """Create a ``PackedShuffle`` for records addressed to blocks or buckets."""
        return PackedShuffle(schema, self.count, self.fan_out, codec)

    def count_keys(self, extract_keys: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count uniform 64-bit keys across all blocks and route the totals back to the blocks for ``corpus_counts``."""
        request_shuffle = self.relay(COUNT_REQUEST_SCHEMA)
        response_shuffle = self.relay(COUNT_RESPONSE_SCHEMA)

        def count_block(block_key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                assign_buckets(extract_keys(docs), request_shuffle.n_addresses),
                return_counts=True,
            )
            block_ids = np.full(len(keys), block_key[0].as_py(), np.uint32)
            columns = [
                (keys >> 32).astype(np.uint32),
                block_ids,
                keys.astype(np.uint32),
                _saturating_cast(counts, np.uint16),
            ]
            return request_shuffle.send(
                pa.table(columns, schema=COUNT_REQUEST_SCHEMA), block_key[0].as_py()
            )

        def aggregate_bucket(
            bucket_key: tuple[pa.Scalar, ...], packed: pa.Table
        ) -> pa.Table:
            return response_shuffle.send(
                _aggregate_bucket_counts(request_shuffle.open(packed)),
                bucket_key[0].as_py(),
            )

        buckets = group_round_robin(
            request_shuffle.deliver(
                group_round_robin(self.rows, "block").applyInArrow(
                    count_block, PACKED_BATCH_SCHEMA
                )
            ),
            "station",
        )
        return response_shuffle.deliver(
            buckets.applyInArrow(aggregate_bucket, PACKED_BATCH_SCHEMA)
        )

    def receive(
        self, packed: DataFrame, func: Callable[..., pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Cogroup each block's documents with the ``packed`` batches delivered to it, and apply ``func``."""
        return (
            group_round_robin(self.rows, "block")
            .cogroup(group_round_robin(packed, "station"))
            .applyInArrow(func, schema)
        )
