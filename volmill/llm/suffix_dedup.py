"""Exact substring deduplication: remove every passage of a minimum length that also occurs in an earlier document.

A suffix array of the whole corpus would not fit in one task, so the corpus is partitioned so that identical passages
are co-located. A window is a substring of the minimum length, and its anchor (minimizer) is the smallest hash among
its substrings of about half that length. Identical windows have the same anchor. Consecutive windows with the same
anchor form a fragment.

1. Count anchors. A fragment whose anchor occurs in no other document cannot be a duplicate and is not shuffled.
2. Shuffle the remaining fragments to shards by anchor. To avoid skew, fragments with a hot anchor are exploded into
   individual windows, which are partitioned by their own hash.
3. In each shard, build the suffix array and Burrows-Wheeler transform of the fragments, compute longest common
   prefixes up to the minimum length, and emit the windows that also occur in an earlier document.
4. Remove the bytes covered by those windows from the documents.

Long documents are processed as overlapping chunks and reassembled at the end.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.llm.arrays import (
    GOLDEN,
    LOW_BYTE_MASKS,
    binary_column,
    byte_view,
    is_new,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    stable_argsort,
    find_true_runs,
)
from volmill.llm.blocks import (
    BLOCK_BYTES,
    SEGMENTS_PER_BLOCK,
    Blocks,
    corpus_counts,
    assign_buckets,
)
from volmill.llm.bwt import earliest_holders
from volmill.llm.columns import MAX_ID, select_id_and_text
from volmill.llm.relay import MAX_FAN_OUT, PACKED_BATCH_SCHEMA, group_round_robin
from volmill.llm.shared_ids import split_by_shared_id
from volmill.models.batches import list_column, struct_column

MAX_ANCHOR_BYTES = 24
# Hash and index in batches that fit in the CPU cache.
HASH_BATCH_SIZE = 1 << 15
INDEX_BATCH_SIZE = 1 << 16
# Deduplicate fragments before indexing only if their anchor has more fragments than this.
HOT_ANCHOR_FRAGMENTS = 256

REPEAT_SCHEMA = pa.schema(
    {"address": pa.uint32(), "start": pa.int32(), "length": pa.int32()}
)
FRAGMENT_SCHEMA = pa.unify_schemas(
    [
        REPEAT_SCHEMA,
        pa.schema(
            {
                "block": pa.uint32(),
                "holder": pa.int64(),
                "tag": pa.uint32(),
                "text": pa.binary(),
            }
        ),
    ]
)
RESULT_SCHEMA = (
    "doc_id long, version string, n_bytes long, own_start long, "
    "removed array<struct<start: long, end: long>>, kept binary"
)


class Fragments(NamedTuple):
    """Byte ranges within a block, each with its document id (``holders``) and partition key (``keys``)."""

    starts: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    keys: np.ndarray

    def where(self, mask: np.ndarray) -> "Fragments":
        """Filter the fragments by a boolean mask."""
        return Fragments(*(values[mask] for values in self))

    def text(self, data: np.ndarray) -> pa.Array:
        """Return the bytes of each fragment."""
        return binary_column(
            data[concat_ranges(self.starts, self.lengths)],
            lengths_to_offsets(self.lengths),
        )


def _concat_fragments(*parts: Fragments) -> Fragments:
    return Fragments(*map(np.concatenate, zip(*parts)))


def _sort_block(docs: pa.Table) -> pa.Table:
    """Sort a block deterministically so that byte offsets are consistent across passes."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _lane_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), max(length - 8, 0)]


def _anchors(data: np.ndarray, window_size: int, anchor_bytes: int) -> np.ndarray:
    """Compute the anchor of every window in ``data``."""
    hashes = mix64(uint64_windows(data) & LOW_BYTE_MASKS[min(anchor_bytes, 8)])
    count = len(data) - anchor_bytes + 1
    min_hashes = np.zeros(count, np.uint64)
    for offset in _lane_offsets(anchor_bytes):
        min_hashes = min_hashes * GOLDEN + hashes[offset : offset + count]
    covered = 1
    while step := min(covered, window_size - anchor_bytes + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _split_into_fragments(docs: pa.Table, window_size: int) -> Fragments:
    """Split documents into fragments so that each window belongs to exactly one fragment."""
    data, offsets = byte_view(docs["text"])
    anchor_bytes = min((window_size + 1) // 2, MAX_ANCHOR_BYTES)
    run_offsets = []
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - window_size + 1, HASH_BATCH_SIZE):
        overlap = min(start, 1)
        batch_anchors = _anchors(
            data[start - overlap : start + HASH_BATCH_SIZE + window_size - 1],
            window_size,
            anchor_bytes,
        )
        run_starts = np.flatnonzero(is_new(batch_anchors))[overlap:]
        run_offsets.append(run_starts + start - overlap)
        anchors.append(mix64(batch_anchors[run_starts]))
    run_offsets = np.concatenate([*run_offsets, [len(data)]])
    anchors = np.concatenate(anchors)

    eligible_docs = np.flatnonzero(np.diff(offsets) >= window_size)
    doc_starts = offsets[eligible_docs]
    doc_stops = offsets[eligible_docs + 1] - window_size + 1
    first_runs = np.searchsorted(run_offsets, doc_starts, "right") - 1
    n_runs = np.searchsorted(run_offsets, doc_stops) - first_runs
    doc_idx = parent_indices(n_runs)
    run_idx = concat_ranges(first_runs, n_runs)
    starts = np.maximum(run_offsets[run_idx], doc_starts[doc_idx])
    ends = np.minimum(run_offsets[run_idx + 1], doc_stops[doc_idx])

    # Periodic text can keep the same anchor indefinitely, so split runs at the maximum length for non-periodic text.
    max_windows = window_size - anchor_bytes + 1
    n_parts = -((starts - ends) // max_windows)
    parent_idx = parent_indices(n_parts)
    starts = starts[parent_idx] + max_windows * concat_ranges(0, n_parts)
    doc_ids = (
        docs["doc_id"].fill_null(MAX_ID).to_numpy()[eligible_docs[doc_idx[parent_idx]]]
    )
    return Fragments(
        starts,
        np.minimum(ends[parent_idx] - starts, max_windows) + window_size - 1,
        doc_ids,
        anchors[run_idx[parent_idx]],
    )


def _anchors_per_document(docs: pa.Table, window_size: int) -> np.ndarray:
    fragments = _split_into_fragments(docs, window_size)
    order = stable_argsort(fragments.keys >> 32)
    anchors = fragments.keys[order]
    return anchors[is_new(anchors) | is_new(fragments.holders[order])]


def _deduplicate_texts(
    texts: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, the minimum document id of each, and each input's index into the distinct texts."""
    encoded = texts.dictionary_encode()
    inverse = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), MAX_ID)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    return encoded.dictionary, min_doc_ids, inverse


def _split_first_and_later_copies(
    fragments: Fragments, data: np.ndarray
) -> tuple[Fragments, Fragments]:
    """Split a block's fragments into first occurrences and duplicates, so that common passages do not cause skew."""
    _, min_doc_ids, inverse = _deduplicate_texts(
        fragments.text(data), fragments.holders
    )
    is_duplicate = min_doc_ids[inverse] < fragments.holders
    return fragments.where(~is_duplicate), fragments.where(is_duplicate)


def _explode_windows(
    fragments: Fragments, data: np.ndarray, window_size: int
) -> Fragments:
    n_windows = fragments.lengths - window_size + 1
    starts = concat_ranges(fragments.starts, n_windows)
    lanes = uint64_windows(data)
    keys = np.zeros(len(starts), np.uint64)
    for offset in _lane_offsets(window_size):
        keys = mix64(
            keys + (lanes[starts + offset] & LOW_BYTE_MASKS[min(window_size, 8)])
        )
    return Fragments(
        starts,
        np.full(len(starts), window_size),
        np.repeat(fragments.holders, n_windows),
        keys,
    )


def _route_fragments(
    block: int,
    docs: pa.Table,
    anchor_counts: pa.Table,
    window_size: int,
    hot_docs: int,
    n_shards: int,
) -> pa.Table:
    """Assign a block's fragments to shards. Duplicates of hot fragments are sent without text and just pass through."""
    data = byte_view(docs["text"])[0]
    fragments = _split_into_fragments(docs, window_size)
    doc_freqs = corpus_counts(fragments.keys, anchor_counts, n_shards)
    hot_fragments, duplicate_fragments = _split_first_and_later_copies(
        fragments.where(doc_freqs > hot_docs), data
    )
    windows, duplicate_windows = _split_first_and_later_copies(
        _explode_windows(hot_fragments, data, window_size), data
    )

    candidates = _concat_fragments(
        fragments.where((doc_freqs > 1) & (doc_freqs <= hot_docs)), windows
    )
    payload = {
        "holder": candidates.holders,
        "tag": candidates.keys.astype(np.uint32),
        "text": candidates.text(data),
    }
    to_index = {
        "address": assign_buckets(candidates.keys, n_shards) >> 32,
        "start": candidates.starts,
        "length": candidates.lengths,
        **payload,
    }
    starts, lengths, *_ = _concat_fragments(duplicate_fragments, duplicate_windows)
    passthrough = {
        "address": np.full(len(starts), block, np.uint64),
        "start": starts,
        "length": lengths,
    }
    routed = pa.concat_tables(
        map(pa.table, [to_index, passthrough]), promote_options="default"
    )
    return routed.append_column(
        "block", pa.array(np.full(routed.num_rows, block, np.uint32))
    )


def _pick_representatives(texts: pa.Array, tags: np.ndarray) -> np.ndarray:
    """Map each fragment to the one to index: itself, or the first identical fragment if its anchor is hot."""
    group_sizes = np.diff(np.flatnonzero(is_new(tags)), append=len(tags))
    representatives = np.arange(len(tags))
    hot_idx = np.flatnonzero(np.repeat(group_sizes > HOT_ANCHOR_FRAGMENTS, group_sizes))
    _, first_idx, inverse = _deduplicate_texts(texts.take(hot_idx), hot_idx)
    representatives[hot_idx] = first_idx[inverse]
    return representatives


def _earliest_doc_per_window(
    texts: pa.Array, doc_ids: np.ndarray, tags: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the id of the earliest document containing each window. Fragments must be sorted by tag."""
    representatives, inverse = np.unique(
        _pick_representatives(texts, tags), return_inverse=True
    )
    min_doc_ids = doc_ids[representatives]
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    data, offsets = byte_view(texts.take(representatives))
    lengths = np.diff(offsets)
    tag_starts = inverse[is_new(tags)]
    batch_bounds = [
        *tag_starts[is_new(offsets[tag_starts] // INDEX_BATCH_SIZE)],
        len(representatives),
    ]
    batch_results = [
        earliest_holders(
            data[offsets[low] : offsets[high]],
            lengths[low:high],
            min_doc_ids[low:high],
            window_size,
        )
        for low, high in zip(batch_bounds, batch_bounds[1:])
    ]
    n_windows = lengths - window_size + 1
    return np.concatenate([min_doc_ids[:0], *batch_results])[
        concat_ranges(lengths_to_offsets(n_windows)[inverse], n_windows[inverse])
    ]


def _find_repeats(shard: pa.Table, window_size: int) -> pa.Table:
    """Return the spans in a shard that also occur in an earlier document, addressed to their source blocks."""
    passthrough = (
        shard.filter(shard["text"].is_null())
        .select(["block", "start", "length"])
        .rename_columns(REPEAT_SCHEMA.names)
    )
    shard = shard.filter(shard["text"].is_valid())
    shard = shard.take(stable_argsort(shard["tag"].to_numpy()))
    doc_ids = shard["holder"].to_numpy()
    n_windows = shard["length"].to_numpy() - window_size + 1
    min_doc_ids = _earliest_doc_per_window(
        shard["text"].combine_chunks(), doc_ids, shard["tag"].to_numpy(), window_size
    )

    offsets = lengths_to_offsets(n_windows)
    run_starts, run_ends = find_true_runs(
        min_doc_ids < np.repeat(doc_ids, n_windows), offsets
    )
    fragment_idx = np.searchsorted(offsets, run_starts, "right") - 1
    starts = (
        shard["start"].to_numpy()[fragment_idx] + run_starts - offsets[fragment_idx]
    )
    repeats = pa.table(
        [
            shard["block"].take(fragment_idx),
            starts,
            run_ends - run_starts + window_size - 1,
        ],
        schema=REPEAT_SCHEMA,
    )
    return pa.concat_tables([repeats, passthrough])


def _remove_spans(chunks: pa.Table, repeats: pa.Table) -> pa.Table:
    """Return the removed spans and kept bytes of each chunk in a block, excluding its overlap with adjacent chunks."""
    chunks = _sort_block(chunks)
    data, offsets = byte_view(chunks["text"])
    starts = repeats["start"].to_numpy()
    end_by_start = np.zeros(len(data), np.int32)
    end_by_start[starts] = starts + repeats["length"].to_numpy()
    is_covered = np.maximum.accumulate(end_by_start) > np.arange(
        len(data), dtype=np.int32
    )

    own_start, n_before, n_own = (
        chunks[name].to_numpy() for name in ("own_start", "n_before", "n_own")
    )
    section_lengths = np.column_stack(
        [n_before, n_own, np.diff(offsets) - n_before - n_own]
    )
    is_owned = np.repeat(
        np.tile([False, True, False], len(section_lengths)), section_lengths.ravel()
    )
    starts, ends = find_true_runs(is_covered & is_owned, offsets)
    chunk_idx = np.searchsorted(offsets, starts, "right") - 1
    shift = (own_start - n_before - offsets[:-1])[chunk_idx]
    removed_spans = list_column(
        chunk_idx,
        struct_column(start=starts + shift, end=ends + shift),
        chunks.num_rows,
    )
    n_removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    kept_bytes = binary_column(
        data[is_owned & ~is_covered], lengths_to_offsets(n_own) - n_removed_before
    )
    metadata = chunks.select(["doc_id", "version", "n_bytes", "own_start"])
    return metadata.append_column("removed", removed_spans).append_column(
        "kept", kept_bytes
    )


def _split_into_chunks(docs: DataFrame, size: int, window_size: int) -> DataFrame:
    """Split texts into chunks of ``n_own`` bytes from ``own_start``, plus up to ``window_size - 1`` on each side."""
    return (
        docs.selectExpr(
            "doc_id",
            "version",
            "binary(text) AS text",
            "bigint(octet_length(text)) AS n_bytes",
        )
        .withColumn(
            "own_start",
            F.expr(f"explode_outer(sequence(0, greatest(n_bytes - 1, 0), {size}))"),
        )
        .withColumn("n_before", F.least("own_start", F.lit(window_size - 1)))
        .withColumn("n_own", F.expr(f"least(n_bytes - own_start, {size})"))
        .withColumn(
            "text",
            F.expr(
                f"substring(text, own_start - n_before + 1, n_before + n_own + {window_size - 1})"
            ),
        )
    )


def _reassemble_documents(chunks: DataFrame, size: int) -> DataFrame:
    """Reassemble documents from deduplicated chunks and merge adjacent spans. Only long documents are shuffled."""
    long_docs = (
        chunks.where(F.col("n_bytes") > size)
        .groupBy("doc_id", "version", "n_bytes")
        .agg(
            F.expr("sort_array(flatten(collect_list(removed))) AS spans"),
            F.expr("listagg(kept) WITHIN GROUP (ORDER BY own_start) AS kept"),
        )
    )
    starts = F.array_except("spans.start", "spans.end")
    ends = F.array_except("spans.end", "spans.start")
    reassembled = long_docs.withColumn(
        "removed", F.arrays_zip(starts.alias("start"), ends.alias("end"))
    ).drop("spans")
    return (
        chunks.where(F.col("n_bytes") <= size)
        .drop("own_start")
        .unionByName(reassembled)
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    hot_docs: int = 20_000,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the text's UTF-8 length ``n_bytes``, the maximal ``removed`` spans as
    ``start`` and ``end``, and the ``kept`` bytes. ``kept`` is binary because a span may split a multi-byte character.
    Substrings are matched against the original input and never cross document boundaries. ``hot_docs`` (the document
    frequency above which an anchor is hot), ``block_bytes`` and ``fan_out`` affect partitioning, but not the result.

    Null text is treated as empty. Duplicates within a document or between rows with the same id are kept. Null ids
    sort last. Rows with the same id and text are processed once and share the result. A long text is distributed
    across blocks, and is fully materialized only in the scan and the output, where it needs a few times its size in
    memory.
    """
    if min(min_bytes, hot_docs) < 1:
        raise ValueError("min_bytes and hot_docs must be at least 1")
    (unique_id_docs, shared_id_docs), chunk_size = split_by_shared_id(
        select_id_and_text(docs)
    ), max(block_bytes // SEGMENTS_PER_BLOCK, min_bytes)
    shared_id_docs = shared_id_docs.withColumn(
        "version", F.expr("concat_ws(':', string(doc_id), sha2(text, 256))")
    )
    chunks = _split_into_chunks(
        unique_id_docs.unionByName(shared_id_docs.distinct(), allowMissingColumns=True),
        chunk_size,
        min_bytes,
    )
    blocks = Blocks.of(chunks, ["doc_id", "version", "own_start"], block_bytes, fan_out)
    # Fragments overlap, so their text dominates the shuffle and is worth compressing.
    fragment_relay = blocks.relay(FRAGMENT_SCHEMA, "zstd")
    repeat_relay = blocks.relay(REPEAT_SCHEMA)

    def route_block(
        block: tuple[pa.Scalar, ...], texts: pa.Table, counts: pa.Table
    ) -> pa.Table:
        routed = _route_fragments(
            block[0].as_py(),
            _sort_block(texts),
            counts,
            min_bytes,
            hot_docs,
            fragment_relay.n_addresses,
        )
        return fragment_relay.send(routed, block[0].as_py())

    def find_shard_repeats(shard: tuple[pa.Scalar, ...], batches: pa.Table) -> pa.Table:
        return repeat_relay.send(
            _find_repeats(fragment_relay.open(batches), min_bytes), shard[0].as_py()
        )

    anchor_counts = blocks.count_keys(
        lambda texts: _anchors_per_document(texts, min_bytes)
    )
    shards = group_round_robin(
        fragment_relay.deliver(
            blocks.receive(anchor_counts, route_block, PACKED_BATCH_SCHEMA)
        ),
        "station",
    )
    repeats = repeat_relay.deliver(
        shards.applyInArrow(find_shard_repeats, PACKED_BATCH_SCHEMA)
    )
    deduped = blocks.receive(
        repeats,
        lambda texts, batches: _remove_spans(texts, repeat_relay.open(batches)),
        RESULT_SCHEMA,
    )
    if blocks.longest >= chunk_size:
        deduped = _reassemble_documents(deduped, chunk_size)
    results = deduped.where("version IS NULL").unionByName(
        shared_id_docs.select("version").join(deduped, "version")
    )
    return results.select("doc_id", "n_bytes", "removed", "kept")
