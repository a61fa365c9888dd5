"""The k-nearest-neighbour quality classifier. Low-quality texts are deliberately corrupted."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    random_text,
    collect_sorted,
    table,
    with_clashing_columns,
    words,
)
from tests.llm.plain_quality import reference_scores
from volmill.llm.quality import (
    fit_quality,
    latent_model,
    score_quality,
    term_vectors,
    knn_scores,
)

LABEL_SCHEMA = "doc_id long, quality int"


def sample(seed):
    """Return a (text, label) pair: prose (1) or one of three kinds of corrupted text (0)."""
    tokens = words(seed, 40 + seed % 50)
    corrupted_texts = [
        "#$ ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:3] * 30),
    ]
    return (corrupted_texts[seed % 6], 0) if seed % 6 < 3 else (" ".join(tokens), 1)


def make_labelled_docs(spark, seeds):
    docs = documents(spark, [(seed, sample(seed)[0]) for seed in seeds])
    return docs, table(spark, [(seed, sample(seed)[1]) for seed in seeds], LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(*make_labelled_docs(spark, range(300)), max_examples=200)


def test_classifies_unseen_texts(spark, model):
    docs, labels = make_labelled_docs(spark, range(1000, 1200))
    assert collect_sorted(
        score_quality(docs, model), "doc_id", "predicted"
    ) == collect_sorted(labels, "*")


def test_training_examples_are_capped_and_independent_of_duplicates_and_partitioning(
    spark, model
):
    docs, labels = make_labelled_docs(spark, range(300))
    invalid_labels = table(
        spark, [(None, 1), (5, None), (6, 7), (9999, 0)], LABEL_SCHEMA
    )
    refitted = fit_quality(
        with_clashing_columns(docs.union(docs)),
        labels.union(labels).union(invalid_labels),
        max_examples=200,
    )
    assert len(model.labels) == 200
    np.testing.assert_array_equal(refitted.examples, model.examples)


def test_scores_match_reference_end_to_end(spark):
    # Flip every fourth label so that neighbours disagree and each weight affects the score.
    training_set = [
        (sample(seed)[0], sample(seed)[1] ^ (seed % 4 == 0)) for seed in range(150)
    ]
    texts = [sample(seed)[0] for seed in range(500, 540)] + [
        "x",
        'He said: "No (2x)."\r\n\tWhy? a_b ' + "z" * 40,
    ]
    docs = documents(spark, enumerate(text for text, _ in training_set))
    labels = table(spark, enumerate(label for _, label in training_set), LABEL_SCHEMA)
    scored = score_quality(
        documents(spark, enumerate(texts)), fit_quality(docs, labels)
    )
    scores = [score for _, score in collect_sorted(scored, "doc_id", "score")]
    assert len(set(scores)) > 20
    assert scores == pytest.approx(
        list(reference_scores(training_set, texts)), abs=1e-5
    )


def test_blockwise_knn_matches_brute_force():
    rng = np.random.default_rng(0)
    terms = term_vectors(pa.array([random_text(seed, 20) for seed in range(5000)]))
    model = latent_model(terms[100:], rng.integers(0, 2, 4900), 16)
    vectors = (terms[:100] - model.centre) @ model.basis
    cosines = (
        vectors @ model.examples.T / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    weights = np.where(cosines >= np.sort(cosines)[:, [-9]], cosines, 0)
    np.testing.assert_allclose(
        knn_scores(model, terms[:100], 9), weights @ model.labels / weights.sum(axis=1)
    )


def test_term_vectors_are_independent_of_batching():
    texts = [
        "a a",
        "a a a a a a a a a a",
        "",
        "a",
        "É",
        random_text(1, 300),
        random_text(1, 300),
    ]
    unbatched = np.vstack([term_vectors(pa.array([text])) for text in texts])
    np.testing.assert_array_equal(term_vectors(pa.array(texts)), unbatched)


def test_nulls_duplicate_rows_and_long_texts(spark, model):
    partly_corrupted = f"{random_text(1, 3000)} {'#$ '.join(words(2, 200_000))}"
    rows = [
        (1, None),
        (2, " \n"),
        (3, random_text(3, 60)),
        (3, random_text(3, 60)),
        (4, partly_corrupted),
        (None, random_text(4, 60)),
    ]
    scored = score_quality(with_clashing_columns(documents(spark, rows)), model)
    expected = zip([1, 2, 3, 3, 4, None], [0, 0, 1, 1, 0, 1])
    assert collect_sorted(scored, "doc_id", "score", "quality") == [
        (*pair, "mine") for pair in expected
    ]


def test_empty_tables(spark, model):
    assert score_quality(documents(spark, []), model).isEmpty()
    empty_model = fit_quality(*make_labelled_docs(spark, []))
    scored = score_quality(documents(spark, [(1, "text"), (2, "")]), empty_model)
    assert collect_sorted(scored, "doc_id", "score") == [(1, 1), (2, 0)]
