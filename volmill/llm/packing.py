"""Pack documents into fixed-length sequences that each contain the sources in their target proportions.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In every cycle a
queue is credited its share of one sequence, sends as many whole tokens as its credit covers, and carries the rest
over as its deficit. The resulting stream is split into sequences, so only the last one can be partially filled.

The number of tokens a queue has sent after any number of cycles depends only on its own quantum. Cycles are therefore
grouped into windows (the ``era`` column). One task schedules each window using only the token ranges sent in it, and a
running total gives each window's global offset. The result matches a single sequential scheduler, regardless of the
number of sources or how documents are partitioned.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.llm.arrays import (
    binary_column,
    byte_view,
    is_new,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
)
from volmill.llm.columns import id_or_max, text_or_empty
from volmill.llm.lookups import salted_join
from volmill.llm.offsets import with_offset
from volmill.llm.tokens import Vocabulary, tokenize
from volmill.schemas import DOUBLE, TEXT, columns
from volmill.sources.scratch import ScratchSpace, materialize
from volmill.sources.values import create_local_dataframe

SEQUENCE_LENGTH = 2048
MIN_TURN_TOKENS = 64
SLICE_BYTES = 2 << 20
# A power of two, so that a window's credit exactly equals the total credit of its cycles.
CYCLES_PER_WINDOW = 64
PIECE_SCHEMA = (
    "doc_id long, copy long, source string, doc_tokens long, "
    "start long, length long, sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Scheduler for queues of ``totals`` tokens, with initial ``deficits``, per-cycle ``quanta`` and chunk sizes ``grains``."""

    totals: np.ndarray
    quanta: np.ndarray
    grains: np.ndarray
    deficits: np.ndarray

    @classmethod
    def of(
        cls, token_ranges: pa.Table | pa.RecordBatch, cycles_per_step: int = 1
    ) -> Self:
        """Build a scheduler from each row's queue parameters, avoiding a lookup table of all queues."""
        totals, quanta, *other_fields = (
            token_ranges[name].to_numpy()
            for name in ("total", "quantum", "grain", "deficit")
        )
        return cls(totals, quanta * cycles_per_step, *other_fields)

    def sent(self, queue: np.ndarray, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has sent after ``cycles`` cycles: its total credit minus the deficit."""
        n_grains = np.floor(
            (cycles * self.quanta[queue] + self.deficits[queue]) / self.grains[queue]
        )
        return np.minimum(n_grains * self.grains[queue], self.totals[queue]).astype(
            np.int64
        )

    def cycle_of(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the cycle in which a queue sends a token. The two adjustments correct rounding error in the division."""
        required_credit = (token_idx // self.grains[queue] + 1) * self.grains[
            queue
        ] - self.deficits[queue]
        cycle = np.ceil(required_credit / self.quanta[queue]).astype(np.int64) - 1
        cycle += self.sent(queue, cycle + 1) <= token_idx
        return cycle - (self.sent(queue, cycle) > token_idx)

    def cut(
        self, queues: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split token ranges at turn boundaries and return each segment's range index, cycle, start and length."""
        # Probing at intervals of the shortest turn finds every turn without visiting cycles that send nothing.
        stride = (
            np.maximum(self.quanta[queues] // self.grains[queues] - 1, 1).astype(
                np.int64
            )
            * self.grains[queues]
        )
        n_probes = (counts - 2) // stride + 2
        row = parent_indices(n_probes)
        cycle = self.cycle_of(
            queues[row],
            offsets[row]
            + np.minimum(concat_ranges(0, n_probes) * stride[row], counts[row] - 1),
        )
        is_new_turn = is_new(row) | is_new(cycle)
        row, cycle = row[is_new_turn], cycle[is_new_turn]
        start = np.maximum(self.sent(queues[row], cycle), offsets[row])
        return (
            row,
            cycle,
            start,
            np.minimum(self.sent(queues[row], cycle + 1), (offsets + counts)[row])
            - start,
        )

    def turns(
        self, queues: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Schedule all token ranges of complete cycles and return each segment's range index, length and position."""
        row, cycle, start, length = self.cut(queues, offsets, counts)
        order = np.lexsort([start, queues[row], cycle])
        position = np.empty_like(length)
        position[order] = lengths_to_offsets(length[order])[:-1]
        return row, length, position


def _token_ranges(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    return (
        np.arange(table.num_rows),
        table["offset"].to_numpy(),
        table["n_tokens"].to_numpy(),
    )


def _split_at_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        doc_idx, window, start, length = DeficitRoundRobin.of(
            docs, CYCLES_PER_WINDOW
        ).cut(*_token_ranges(docs))
        doc_columns = {name: docs[name].take(doc_idx) for name in docs.schema.names}
        yield pa.record_batch(
            doc_columns | {"offset": start, "n_tokens": length, "era": window}
        )


def _schedule_turns(era: pa.Table) -> pa.Table:
    """Return each token range's turns in one window as (length, stream position) pairs. Queues run in source order."""
    era = era.sort_by([("source", "ascending"), ("offset", "ascending")])
    row, length, position = DeficitRoundRobin.of(era).turns(*_token_ranges(era))
    pairs = np.column_stack([length, position + era["era_start"][0].as_py()]).ravel()
    turns = binary_column(pairs, 2 * lengths_to_offsets(np.bincount(row)))
    return era.select(["serial", "copy", "era"]).append_column("turns", turns)


def _split_into_pieces(
    docs: pa.RecordBatch, length: int, dtype: type
) -> pa.RecordBatch:
    """Split documents at turn and sequence boundaries."""
    counts, (turns, offsets) = docs["n_tokens"].to_numpy(), byte_view(docs["turns"])
    doc_idx, (sizes, positions) = (
        parent_indices(np.diff(offsets) // 16),
        turns.view(np.int64).reshape(-1, 2).T,
    )
    n_sequences = (positions + sizes - 1) // length - positions // length + 1
    turn_idx = parent_indices(n_sequences)
    sequence_ids = concat_ranges(positions // length, n_sequences)
    starts = np.maximum(positions[turn_idx], sequence_ids * length)
    lengths = (
        np.minimum((positions + sizes)[turn_idx], (sequence_ids + 1) * length) - starts
    )

    doc_idx, boundaries = doc_idx[turn_idx], lengths_to_offsets(lengths)
    piece_columns = {
        "doc_tokens": counts[doc_idx],
        "start": boundaries[:-1] - lengths_to_offsets(counts)[doc_idx],
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": starts - sequence_ids * length,
        "ids": binary_column(
            byte_view(docs["ids"])[0].view(dtype).astype("<u4"), boundaries
        ),
    }
    return pa.record_batch(
        {name: docs[name].take(doc_idx) for name in ("doc_id", "copy", "source")}
        | piece_columns
    )


def _with_queue_parameters(
    totals: DataFrame, weights: Mapping[str, float], length: int, grain: int
) -> DataFrame:
    """Add the ``quantum``, ``grain`` and initial ``deficit`` columns to the per-source token totals.

    Initial deficits are staggered so that small queues of equal size do not all send in the same cycles. The grain is
    reduced until the total is close to a multiple of it; otherwise a queue would wait for credit beyond its last token.
    """
    weights_df = create_local_dataframe(
        totals.sparkSession, weights.items(), columns(source=TEXT, weight=DOUBLE)
    )
    sources = totals.join(weights_df, F.expr("origin.source = source"), "left")
    total_tokens, weighted_tokens, weight_sum = sources.selectExpr(
        "sum(total)", "sum(IF(weight > 0, total, 0))", "sum(weight)"
    ).first()
    credit = F.coalesce(
        F.col("weight") * F.lit(weighted_tokens) / F.lit(weight_sum), "total"
    )
    return (
        sources.select(
            "origin", "total", (credit * length / F.lit(total_tokens)).alias("quantum")
        )
        .withColumn("grain", F.ceil(F.col("total") / F.ceil(F.col("total") / grain)))
        .withColumn(
            "deficit",
            F.pmod(F.xxhash64("origin"), F.lit(2**20)) / 2**20 * F.col("grain"),
        )
    )


def _assign_queue_offsets(
    tokens: DataFrame, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each ``serial`` a ``copy`` index among rows with the same id and a start ``offset`` in its queue."""
    rows = tokens.select(
        "serial",
        "n_tokens",
        "content",
        id_or_max().alias("id"),
        F.struct("source").alias("origin"),
    )
    numbered = with_offset(
        rows.withColumn("one", F.lit(1)), "id", ["content", "serial"], "one", scratch
    )
    numbered = scratch.table(numbered.withColumnRenamed("offset", "copy"))
    shuffled = numbered.withColumn("draw", F.xxhash64(F.lit(seed), "id", "copy"))
    queue_offsets = with_offset(
        shuffled, "origin", ["draw", "id", "copy"], "n_tokens", scratch
    )
    return scratch.table(
        queue_offsets.select("serial", "copy", "origin", "offset", "n_tokens")
    )


def _assign_turns(
    queue_offsets: DataFrame, queue_params: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``copy`` index and all scheduled ``turns`` for each ``serial``."""
    docs = (
        salted_join(queue_offsets, queue_params, ["origin"], "serial")
        .withColumn("source", F.col("origin.source"))
        .drop("origin")
    )
    token_ranges = scratch.table(
        docs.mapInArrow(_split_at_windows, f"{docs.schema.toDDL()}, era long")
    )
    window_sizes = token_ranges.groupBy("era").agg(
        F.sum("n_tokens").alias("size"), F.lit(1).alias("one")
    )
    window_starts = with_offset(
        window_sizes, "one", ["era"], "size", scratch
    ).selectExpr("era", "offset AS era_start")
    windows = token_ranges.join(window_starts, "era").groupBy("era")
    scheduled = windows.applyInArrow(
        _schedule_turns, "serial long, copy long, era long, turns binary"
    )
    return scheduled.groupBy("serial", "copy").agg(
        F.expr("listagg(turns) WITHIN GROUP (ORDER BY era) AS turns")
    )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_LENGTH,
    weights: Mapping[str, float] | None = None,
    grain: int = MIN_TURN_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, split them into pieces, and assign each piece a ``sequence_id`` and an ``offset`` within it.

    Each piece also has ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` and ``length`` in the document, and
    its token ``ids`` as little-endian 32-bit integers. Documents are queued in a seeded pseudo-random order.

    Each source has one queue, weighted by default by its share of all tokens so that no queue empties early. Sources
    listed in ``weights`` split their combined share in those proportions instead, and exhausted queues are skipped.
    A queue sends ``grain`` tokens at a time and stays within one grain of its credit, so a smaller grain gives more
    accurate proportions per sequence and a larger one gives longer pieces.

    Null or empty text yields only the end token, and a null source is treated as a separate source. Every row is packed:
    ``copy`` distinguishes rows with duplicate or null ids. A long text is tokenized in full by a single task.
    """
    weights = dict(weights or {})
    if min(length, grain) < 1 or not all(
        0 < weight < math.inf for weight in weights.values()
    ):
        raise ValueError("length, grain and weights must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.xxhash64(text_or_empty(), F.col("source").cast("string")).alias("content"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    tokens = materialize(
        tokenize(texts, vocabulary).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        queue_offsets = _assign_queue_offsets(tokens, seed, scratch)
        dtype = vocabulary.dtype
        totals = scratch.table(
            queue_offsets.groupBy("origin").agg(F.sum("n_tokens").alias("total"))
        )
        turns = materialize(
            _assign_turns(
                queue_offsets,
                _with_queue_parameters(totals, weights, length, grain),
                scratch,
            )
        )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(batch, length, dtype)
            for batch in slice_batches(batches, "ids", SLICE_BYTES)
        )

    return (
        tokens.drop("content")
        .join(turns.hint("shuffle_hash"), "serial")
        .mapInArrow(split_documents, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens``, and ``piece_offsets`` for attention masking."""
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return pieces.groupBy("sequence_id").agg(
        F.rpad(ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list("offset")).alias("piece_offsets"),
    )
