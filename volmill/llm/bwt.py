"""Per-task index over text fragments: suffix array, Burrows-Wheeler transform and longest common prefix (LCP) array.

Each fragment ends with a unique terminator. Terminators sort before all bytes, and among themselves by
position, so no common prefix crosses a fragment boundary.
"""

import numpy as np

from volmill.llm.arrays import (
    LOW_BYTE_MASKS,
    binary_column,
    byte_view,
    is_new,
    uint64_windows,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    stable_argsort,
)

INITIAL_DEPTH = 5


def suffix_array(text: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Sort all suffixes by prefix doubling. ``remaining`` counts the bytes from each position to its terminator."""
    suffixes = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    prefix_len = np.minimum(remaining, INITIAL_DEPTH)
    keys = (
        (uint64_windows(text) & LOW_BYTE_MASKS[prefix_len]).byteswap()
        >> (61 - 8 * INITIAL_DEPTH)
    ).view(np.int64) | prefix_len
    tied_rows = suffixes.copy()
    tied_suffixes = suffixes.copy()
    depth = INITIAL_DEPTH
    while len(tied_rows):
        order = stable_argsort(keys)
        suffixes[tied_rows] = tied_suffixes = tied_suffixes.take(order)
        is_group_start = is_new(keys.take(order)) | (remaining < depth).take(
            tied_suffixes
        )
        rank[tied_suffixes] = group_rank = np.maximum.accumulate(
            tied_rows * is_group_start
        )
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied_rows = tied_rows.take(unresolved)
        tied_suffixes = tied_suffixes.take(unresolved)
        keys = group_rank.take(unresolved) * len(text) + rank[depth:].take(
            tied_suffixes
        )
        depth *= 2
    return suffixes


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor in suffix order, capped at ``limit``.

    Only the Burrows-Wheeler transform ``bwt`` is needed, in which 0 is a terminator (Beller et al., "Computing the
    longest common prefix array based on the Burrows-Wheeler transform", 2013). Suffixes that share a prefix
    form an interval, and intervals are extended backwards by one symbol, breadth first. The first interval to
    end at a boundary determines its LCP, so values are found in ascending order. The search stops at
    ``limit``, and any unvisited boundaries lie within repeats of at least that length.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    symbols = bwt[symbol_order]
    is_start = is_new(symbols) | (symbols == 0)
    is_end = np.append(is_start[1:], True)
    # Per row: the LF mapping (row of the suffix one symbol longer), and the previous and next rows with the same symbol.
    lf_mapping, prev_occurrence, next_occurrence = (
        np.empty(size, np.int32) for _ in range(3)
    )
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.where(is_start, -1, np.roll(symbol_order, 1))
    next_occurrence[symbol_order] = np.where(is_end, size, np.roll(symbol_order, -1))

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(is_end) + 1
    for length in range(limit):
        is_unvisited = lcp.take(ends) == limit
        starts = starts.compress(is_unvisited)
        ends = ends.compress(is_unvisited)
        if not len(ends):
            break
        lcp.put(ends, length)
        # The first and last occurrences of a symbol in an interval map to the bounds of the extended interval.
        offsets = np.cumsum(ends - starts)
        interval_ids = np.cumsum(np.bincount(offsets))[:-1]
        row_starts = starts.take(interval_ids)
        row_ends = ends.take(interval_ids)
        rows = (ends - offsets).take(interval_ids) + np.arange(len(interval_ids))
        extended = lf_mapping.take(rows)
        starts = np.sort(extended.compress(prev_occurrence.take(rows) < row_starts))
        ends = np.sort(extended.compress(next_occurrence.take(rows) >= row_ends)) + 1
    return lcp[:size]


def _add_terminators(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fragments with terminators appended, and the byte distance from each position to its terminator."""
    text = np.insert(data, np.cumsum(lengths), 0)
    return text, np.repeat(np.cumsum(lengths + 1) - 1, lengths + 1) - np.arange(
        len(text)
    )


def _sort_suffixes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array in which duplicate fragments have adjacent terminators, so only one copy needs sorting."""
    encoded = binary_column(data, lengths_to_offsets(lengths)).dictionary_encode()
    codes, (distinct, offsets) = encoded.indices.to_numpy(), byte_view(
        encoded.dictionary
    )
    text, remaining = _add_terminators(distinct, np.diff(offsets))
    suffixes = suffix_array(text, remaining)
    fragment_ids = parent_indices(np.diff(offsets) + 1).take(suffixes)
    n_copies = np.bincount(codes)
    terminators = (np.cumsum(lengths + 1) - 1).take(stable_argsort(codes))
    repeats = n_copies.take(fragment_ids)
    copy_idx = concat_ranges(lengths_to_offsets(n_copies).take(fragment_ids), repeats)
    return terminators.take(copy_idx) - np.repeat(remaining.take(suffixes), repeats)


def earliest_holders(
    data: np.ndarray, lengths: np.ndarray, owner_ids: np.ndarray, window: int
) -> np.ndarray:
    """For each ``window``-byte substring of each fragment, return the minimum owner id of the fragments containing it."""
    (text, remaining), suffixes = _add_terminators(data, lengths), _sort_suffixes(
        data, lengths
    )
    bwt = np.where(remaining > 0, text.astype(np.uint16) + 1, 0)[suffixes - 1]

    is_group_start = lcp_array(bwt, window) < window
    min_owner_ids = np.repeat(owner_ids, lengths + 1)
    group_min = np.minimum.reduceat(
        min_owner_ids[suffixes], np.flatnonzero(is_group_start)
    )
    min_owner_ids[suffixes] = group_min[np.cumsum(is_group_start) - 1]
    return min_owner_ids[
        concat_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths - window + 1)
    ]
