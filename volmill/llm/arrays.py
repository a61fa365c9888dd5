"""NumPy views of Arrow batches, for vectorised processing of all texts in a batch.

Variable-length values are stored contiguously in one array. ``offsets`` holds each start position and the final end.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN, SCRAMBLE_1, SCRAMBLE_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * SCRAMBLE_1
    values = (values ^ (values >> 27)) * SCRAMBLE_2
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each flattened element, given the value lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative keys, using a faster plain sort when key and index pack into 64 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = np.sort(
        keys.astype(np.uint64) << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed & (2**index_bits - 1)).view(np.int64)


def is_new(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values, splitting runs at each offset."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def byte_view(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose values are the bytes of the elements between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * elements.itemsize),
        pa.py_buffer(np.ascontiguousarray(elements)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise a non-empty column of non-zero vectors of equal dimension into the rows of a float64 matrix."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    vectors = (
        list_array.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)
    )
    # Scale by the largest component first so that squaring does not overflow or underflow.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_bytes: int,
    row_overhead_bytes: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes``, counting ``column`` plus ``row_overhead_bytes`` per row."""
    for batch in batches:
        starts = byte_view(batch[column])[1][:-1] + row_overhead_bytes * np.arange(
            batch.num_rows
        )
        boundaries = [*np.flatnonzero(is_new(starts // target_bytes)), batch.num_rows]
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the sliding 8-byte window at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


class Words(NamedTuple):
    """A batch of tokenised texts: word hashes, word lengths in bytes, and the offsets of each text's words."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts on ASCII whitespace and hash each whole word after lowercasing ASCII letters."""
    starts, ends = find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), offsets
    )
    lowered = data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    lengths = ends - starts
    n_lanes = (lengths + 7) // 8
    word_idx = parent_indices(n_lanes)
    lane_offsets = 8 * concat_ranges(0, n_lanes)
    remaining = lengths[word_idx] - lane_offsets
    lane_hashes = mix64(
        mix64(
            uint64_windows(lowered)[starts[word_idx] + lane_offsets]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        + remaining.view(np.uint64)
    )
    return Words(
        np.add.reduceat(lane_hashes, lengths_to_offsets(n_lanes)[:-1]),
        lengths,
        np.searchsorted(starts, offsets),
    )
