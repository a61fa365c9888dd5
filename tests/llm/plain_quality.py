"""Reference quality classifier that processes one text at a time and shares no code with the library."""

import re
from collections import Counter
from itertools import product

import numpy as np

CHAR_CLASSES = [
    rb"[A-Z]",
    rb"[0-9]",
    rb"[ \t]",
    rb"[\n\r]",
    rb"\.",
    rb"[,;:]",
    rb"[!?]",
    rb"[\"'()-]",
    rb"[#-@\[-`{-~]",
]


def splitmix64_finalize(value):
    """Apply the SplitMix64 finalizer."""
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def word_term(word):
    suffixes = (word[start:] for start in range(0, len(word), 8))
    return (
        sum(
            splitmix64_finalize(
                (
                    splitmix64_finalize(int.from_bytes(suffix[:8], "little"))
                    + len(suffix)
                )
                % 2**64
            )
            for suffix in suffixes
        )
        % 256
    )


def count_repeated_ngrams(words):
    seen = set()
    for end in range(1, len(words) + 1):
        ngrams = {
            tuple(words[end - length : end]) for length in (1, 2, 4, 8) if length <= end
        }
        yield len(ngrams & seen)
        seen |= ngrams


def sqrt_frequencies(observed_terms, vocabulary):
    counts = Counter(observed_terms)
    return [(counts[term] / max(counts.total(), 1)) ** 0.5 for term in vocabulary]


def terms(text):
    data = text.encode()
    class_by_byte = {
        b: next(
            (
                i
                for i, pattern in enumerate(CHAR_CLASSES, 1)
                if re.match(pattern, bytes([b]))
            ),
            0,
        )
        for b in set(data)
    }
    classes = [class_by_byte[byte] for byte in data]
    words = data.lower().split()
    return np.array(
        sqrt_frequencies(
            zip(classes, classes[1:], classes[2:]),
            product(range(len(CHAR_CLASSES) + 1), repeat=3),
        )
        + sqrt_frequencies(map(word_term, words), range(256))
        + sqrt_frequencies((min(len(word), 24) for word in words), range(1, 25))
        + sqrt_frequencies(count_repeated_ngrams(words), range(5))
    )


def reference_scores(train_rows, texts, n_components=32, n_neighbors=15):
    """Yield a cosine-weighted k-NN score in PCA space for each text, given ``(text, label)`` training rows."""
    train_features = np.array([terms(text) for text, _ in train_rows])
    mean = train_features.mean(axis=0)
    components = np.linalg.svd(train_features - mean, full_matrices=False).Vh[
        :n_components
    ]

    def embed(vector):
        projected = components @ (vector - mean)
        return projected / np.linalg.norm(projected)

    train_embeddings = np.array([embed(vector) for vector in train_features])
    for text in texts:
        nearest = sorted(
            zip(
                train_embeddings @ embed(terms(text)),
                (label for _, label in train_rows),
            )
        )[-n_neighbors:]
        yield np.average(
            [label for _, label in nearest],
            weights=[max(cosine, 0) for cosine, _ in nearest],
        )
