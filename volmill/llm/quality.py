"""A k-nearest-neighbours quality classifier in a latent semantic space.

Each text has four kinds of terms: character-class trigrams, hashed words, word lengths, and the length of the
repeated n-gram ending at each word. A truncated singular value decomposition of the training examples' term matrix
defines the latent space. The example vectors are broadcast, and every document is compared with all of them.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volmill.llm.arrays import (
    GOLDEN,
    Words,
    binary_column,
    byte_view,
    is_new,
    mix64,
    parent_indices,
    slice_batches,
    stable_argsort,
    split_words,
)
from volmill.llm.columns import text_or_empty, unpack_row, wrapped

# ASCII character classes. Lower-case letters and all non-ASCII bytes form one additional class.
CHARACTER_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
]
N_CLASSES = len(CHARACTER_CLASSES) + 1
CLASS_OF_BYTE = np.array(
    [
        next((i for i, chars in enumerate(CHARACTER_CLASSES, 1) if byte in chars), 0)
        for byte in range(256)
    ],
    np.int16,
)
N_WORD_TERMS = 256
N_LENGTH_TERMS = 24
# Distinguish repeated n-grams of one, two, four and eight words.
N_REPEAT_LEVELS = 4
N_TERMS = N_CLASSES**3 + N_WORD_TERMS + N_LENGTH_TERMS + N_REPEAT_LEVELS + 1

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024
EXAMPLES_PER_BLOCK = 2048


class QualityModel(NamedTuple):
    """The latent space (``centre`` and ``basis``), with the training examples' unit vectors and labels."""

    centre: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _sqrt_term_frequencies(
    doc_idx: np.ndarray, term_idx: np.ndarray, n_docs: int, n_terms: int
) -> np.ndarray:
    """Return square roots of relative term frequencies, so that long texts and frequent terms do not dominate."""
    return _l2_normalize(
        np.sqrt(
            np.bincount(
                doc_idx * n_terms + term_idx, minlength=n_docs * n_terms
            ).reshape(n_docs, n_terms)
        )
    )


def _repeat_levels(words: Words, doc_idx: np.ndarray) -> np.ndarray:
    """Count how many of the 1-, 2-, 4- and 8-grams ending at each word occurred earlier in the same text."""
    levels = np.zeros(len(doc_idx), np.int64)
    ngram_hashes = mix64(words.hashes + doc_idx.view(np.uint64))
    for level in range(N_REPEAT_LEVELS):
        order = stable_argsort(ngram_hashes >> 24)
        levels[order[~is_new(ngram_hashes[order])]] += 1
        ngram_hashes[2**level :] = mix64(
            ngram_hashes[: -(2**level)] * GOLDEN + ngram_hashes[2**level :]
        )
    return levels


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one term vector per text, weighting each kind of term equally. Texts without words get a zero vector."""
    data, offsets = byte_view(texts)
    classes = CLASS_OF_BYTE[data]
    byte_doc_idx = parent_indices(np.diff(offsets))
    trigrams = (classes[:-2] * N_CLASSES + classes[1:-1]) * N_CLASSES + classes[2:]
    is_within_doc = byte_doc_idx[:-2] == byte_doc_idx[2:]
    words = split_words(data, offsets)
    n_words = np.diff(words.offsets)
    word_doc_idx = parent_indices(n_words)
    feature_blocks = [
        _sqrt_term_frequencies(
            byte_doc_idx[2:][is_within_doc],
            trigrams[is_within_doc],
            len(texts),
            N_CLASSES**3,
        ),
        _sqrt_term_frequencies(
            word_doc_idx,
            (words.hashes % N_WORD_TERMS).view(np.int64),
            len(texts),
            N_WORD_TERMS,
        ),
        _sqrt_term_frequencies(
            word_doc_idx,
            np.minimum(words.lengths, N_LENGTH_TERMS) - 1,
            len(texts),
            N_LENGTH_TERMS,
        ),
        _sqrt_term_frequencies(
            word_doc_idx,
            _repeat_levels(words, word_doc_idx),
            len(texts),
            N_REPEAT_LEVELS + 1,
        ),
    ]
    return np.hstack(feature_blocks, dtype=np.float32) * (n_words > 0)[:, None]


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return slice_batches(batches, "text", SLICE_BYTES, SLICE_BYTES // SLICE_ROWS)


def _with_term_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        terms = binary_column(
            term_vectors(batch["text"]).ravel(), N_TERMS * np.arange(batch.num_rows + 1)
        )
        yield batch.drop_columns("text").append_column("terms", terms)


def latent_model(
    terms: np.ndarray, labels: np.ndarray, dimensions: int
) -> QualityModel:
    """Project examples onto the leading right singular vectors of their centred term matrix."""
    centre = terms.sum(axis=0, dtype=np.float64) / max(len(terms), 1)
    nonzero_terms = np.flatnonzero(centre)
    centred = terms[:, nonzero_terms] - centre[nonzero_terms]
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred)
    components = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    basis = np.zeros((N_TERMS, components.shape[1]))
    basis[nonzero_terms] = components
    return QualityModel(
        centre, basis, _l2_normalize(centred @ components), labels.astype(np.float64)
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 32
) -> QualityModel:
    """Fit the model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    ``max_examples`` limits how many examples are collected to the driver and broadcast; above it, the labelled documents
    with the smallest hashes are used. Other label values and labels with no matching document are ignored. Duplicate
    rows count once, and a document with both labels gets their mean.
    """
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sampled = (
        valid_labels.join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        texts.join(F.broadcast(sampled), "doc_id")
        .select(F.xxhash64("doc_id").alias("draw"), "label", "text")
        .mapInArrow(_with_term_vectors, "draw long, label double, terms binary")
        .groupBy("draw", "label")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
        .sort_by("draw")
    )
    terms = byte_view(examples["terms"])[0].view(np.float32).reshape(-1, N_TERMS)
    has_words = terms.any(axis=1)
    return latent_model(
        terms[has_words], examples["label"].to_numpy()[has_words], dimensions
    )


def knn_scores(model: QualityModel, terms: np.ndarray, n_neighbours: int) -> np.ndarray:
    """Return the cosine-weighted mean label of each text's nearest neighbours. Similarities are computed in blocks."""
    vectors = _l2_normalize((terms - model.centre) @ model.basis)
    similarities = labels = np.empty((len(terms), 0))
    for start in range(0, len(model.labels), EXAMPLES_PER_BLOCK):
        dot_products = vectors @ model.examples[start : start + EXAMPLES_PER_BLOCK].T
        nearest = np.argpartition(
            dot_products, -min(n_neighbours, dot_products.shape[1])
        )[:, -n_neighbours:]
        similarities = np.hstack(
            [similarities, np.take_along_axis(dot_products, nearest, 1)]
        )
        labels = np.hstack([labels, model.labels[start + nearest]])
    nearest = np.argsort(similarities, kind="stable")[:, -n_neighbours:]
    weights = np.maximum(np.take_along_axis(similarities, nearest, 1), 0)
    weighted_sum = (weights * np.take_along_axis(labels, nearest, 1)).sum(axis=1)
    total_weight = weights.sum(axis=1)
    prior = np.full(len(terms), model.labels.mean() if len(model.labels) else 1.0)
    return np.divide(
        weighted_sum, total_weight, out=prior, where=total_weight > 0
    ) * terms.any(axis=1)


def quality_score(
    spark: SparkSession, model: QualityModel, n_neighbours: int
) -> Column:
    """Return a column expression that scores each document's full text."""
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        batches = _slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        knn_scores(
                            local_model, term_vectors(batch["text"]), n_neighbours
                        )
                        for batch in batches
                    ),
                ]
            )
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and score every text twice.
    return score.asNondeterministic()(text_or_empty())


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 15, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 at or above the threshold, else 0) columns without a shuffle.

    The score depends only on the text, so duplicate rows and rows with null ids are scored like any other. Null
    text and text without words score 0. A text similar to no example gets the fraction of positive examples, or 1 if
    the model has no examples, so an untrained filter removes nothing. Ties for the last neighbour are broken
    deterministically. A long text is processed in full by a single task, using memory of some tens of times its
    size.
    """
    scored = docs.select(
        wrapped(), quality_score(docs.sparkSession, model, n_neighbours).alias("score")
    )
    return unpack_row(
        scored,
        score=F.col("score"),
        predicted=(F.col("score") >= threshold).cast("int"),
    )
