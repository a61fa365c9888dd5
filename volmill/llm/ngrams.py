"""Compute Rabin-Karp fingerprints of all word n-grams in a batch of texts, and map them back to their words.

Texts are lowercased (ASCII only), split into phrases at punctuation and line breaks, and tokenized on spaces and
tabs. N-grams never cross a phrase boundary.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from volmill.llm.arrays import (
    GOLDEN,
    binary_column,
    byte_view,
    mix64,
    lengths_to_offsets,
    parent_indices,
    split_words,
    find_true_runs,
)

PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
NORMALIZATION_TABLE = bytes.maketrans(
    CAPITALS + BLANKS + PHRASE_DELIMITERS,
    CAPITALS.lower() + b" " * len(BLANKS) + b"\n" * len(PHRASE_DELIMITERS),
)
# Polynomial hashes are computed modulo 2**64, where an odd base has a multiplicative inverse.
BASE = GOLDEN
INVERSE_BASE = np.uint64(pow(int(GOLDEN), -1, 2**64))


def split_into_chunks(
    text: bytes, n_bytes: int, max_words: int
) -> Iterator[tuple[bytes, int]]:
    """Split a text at the next word boundary after every ``n_bytes``, yielding each chunk and its non-overlap length.

    Each chunk overlaps the next by enough words to complete any n-gram that starts before the overlap.
    """
    word_char = b"[^" + BLANKS + PHRASE_DELIMITERS + b"]"
    overlap_pattern = re.compile(
        b"(%b*)(?:[%b]+%b+){0,%d}" % (word_char, BLANKS, word_char, max_words - 1)
    )
    start = 0
    while start < len(text):
        match = overlap_pattern.match(text, min(start + n_bytes, len(text)))
        yield text[start : match.end()], match.end(1) - start
        start = match.end(1)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base))


class NGrams:
    """N-gram index over rows of ``text``, ``n_own`` (bytes before the overlap), ``lang`` and its hash ``lang_key``."""

    def __init__(self, texts: pa.Table):
        coefficients = self._read(*texts.combine_chunks().to_batches())
        self._prefixes = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(coefficients * _powers(BASE, len(coefficients))),
            ]
        )
        self._unshift = _powers(INVERSE_BASE, len(coefficients))

    def _read(self, batch: pa.RecordBatch) -> np.ndarray:
        """Tokenize the batch and return each word's language-specific hash, used as its polynomial coefficient."""
        data, offsets = byte_view(batch["text"])
        data = np.frombuffer(data.tobytes().translate(NORMALIZATION_TABLE), np.uint8)
        is_delimiter = data == ord("\n")
        is_word_char = ~is_delimiter & (data != ord(" "))
        starts, ends = find_true_runs(is_word_char, offsets)
        row_indices = parent_indices(np.diff(np.searchsorted(starts, offsets))).astype(
            np.int32
        )
        self._piece = row_indices + np.searchsorted(
            np.flatnonzero(is_delimiter), starts
        ).astype(np.int32)
        self._is_own = starts < (offsets[:-1] + batch["n_own"].to_numpy())[row_indices]

        words = binary_column(
            data[is_word_char], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        self._vocabulary, self._word = words.dictionary, words.indices.to_numpy()
        self._langs, self._lang = (
            langs.dictionary,
            langs.indices.to_numpy()[row_indices],
        )
        hashes = (
            split_words(*byte_view(self._vocabulary)).hashes
            if len(starts)
            else np.empty(0, np.uint64)
        )
        return (
            hashes[self._word]
            ^ batch["lang_key"].to_numpy().view(np.uint64)[row_indices]
        )

    def starts(self, n: int) -> np.ndarray:
        """Return the index of each n-gram's first word. For ``n = 0``, an empty n-gram starts at every word."""
        end_phrase_ids = self._piece[max(n - 1, 0) :]
        return np.flatnonzero(
            (self._piece[: len(end_phrase_ids)] == end_phrase_ids)
            & self._is_own[: len(end_phrase_ids)]
        )

    def fingerprints(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Return language-specific n-gram fingerprints: differences of prefix hashes, normalized for position."""
        return mix64(
            (self._prefixes[starts + n] - self._prefixes[starts])
            * self._unshift[starts]
        )

    def spell(self, starts: np.ndarray, n: int, addresses: np.ndarray) -> pa.Table:
        """Count n-grams by their actual words to resolve fingerprint collisions.

        Returns each n-gram's ``address``, ``count`` and ``spelling`` (its words, a newline and its language).
        """
        word_cols = {f"word{i}": self._word[starts + i] for i in range(n)}
        occurrences = pa.table(
            {"address": addresses, "lang": self._lang[starts], **word_cols}
        )
        counts = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        ngram_text = (
            pc.binary_join_element_wise(
                *(self._vocabulary.take(counts[name]) for name in word_cols), b" "
            )
            if n
            else b""
        )
        spelling = pc.binary_join_element_wise(
            ngram_text, self._langs.take(counts["lang"]), b"\n"
        )
        return pa.table(
            {
                "address": counts["address"],
                "spelling": spelling,
                "count": counts["count_all"],
            }
        )
