"""Tests for near-duplicate embedding detection using a proximity graph."""

import numpy as np
import pytest

from tests.llm.brute_force import cosine_components
from tests.llm.corpora import collect_sorted, table, with_clashing_columns
from volmill.llm import embedding_dedup
from volmill.llm.embedding_dedup import GraphIndex, embedding_components
from volmill.llm.vector_cells import CosineThresholds, overlapping_cells
from volmill.llm.vector_graph import build_graph, medoids, range_search, robust_prune
from volmill.sources.scratch import ScratchSpace

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(sizes, noise, seed=0):
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        l2_normalize(rng.normal(size=(len(sizes), 64))), sizes, axis=0
    )
    return l2_normalize(
        centroids + noise * l2_normalize(rng.normal(size=centroids.shape))
    )


def make_planted_duplicates():
    """Generate singletons, pairs on both sides of the threshold, exact duplicates and a cluster larger than a shard."""
    cluster_specs = [([1] * 1200, 0), ([2] * 400, 0.14), ([3] * 20, 0), ([700], 0.1)]
    vectors = np.vstack(
        [
            make_clustered_vectors(sizes, noise, seed)
            for seed, (sizes, noise) in enumerate(cluster_specs)
        ]
    )
    ids = np.random.default_rng(9).permutation(len(vectors)).tolist()
    return [
        (vec_id, vector.tolist(), int(vec_id % 10 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]


def test_pruning_keeps_one_edge_per_direction():
    angles = np.array([0, 0.1, 0.15, 0.2, -0.3])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        np.array([0]), vectors, np.array([[3, 4, -1, 2, 1]]), 3
    ).tolist() == [[1, 4, -1]]


def test_range_search_expands_beyond_beam_width():
    vectors = (
        np.random.default_rng(1)
        .permutation(make_clustered_vectors([300] + [1] * 300, 0.1))
        .astype(np.float32)
    )
    entry_points = medoids(vectors, 0.92)
    query, vertex = range_search(
        vectors,
        vectors,
        build_graph(vectors, entry_points, 16, 24),
        entry_points,
        24,
        0.98,
    )
    is_neighbor = vectors @ vectors.T >= 0.98
    assert is_neighbor[query, vertex].all()
    assert len(set(zip(query, vertex))) == len(query) > 0.99 * is_neighbor.sum()


def test_edges_have_no_false_positives_and_high_recall(spark):
    result = embedding_components(
        table(spark, make_planted_duplicates(), SCHEMA),
        label="label",
        index=GraphIndex(shard_size=128),
    )
    ids, degrees, roots, recall = np.array(
        collect_sorted(result, "vec_id", "n_links", "component_id", "audited_recall")
    ).T
    expected_ids, expected_degrees, expected_roots = np.array(
        cosine_components(make_planted_duplicates(), 0.98)
    ).T
    assert (ids == expected_ids).all() and (degrees <= expected_degrees).all()
    assert (expected_roots[roots.astype(int)] == expected_roots).all()
    assert degrees.sum() / expected_degrees.sum() > 0.99 and recall[0] > 0.99
    assert degrees[expected_degrees == 1].mean() > 0.95


def test_audit_measures_low_recall_and_widens_index(spark):
    rows = [
        (i, vector.tolist(), 0)
        for i, vector in enumerate(make_clustered_vectors([2] * 150, 0.1))
    ]
    embeddings = table(spark, rows, SCHEMA)
    low_recall_index = GraphIndex(degree=3, beam=6)
    baseline = embedding_components(embeddings, index=low_recall_index, min_recall=0)
    degrees, recall = np.array(collect_sorted(baseline, "n_links", "audited_recall")).T
    assert recall[0] == pytest.approx(degrees.mean()) and recall[0] < 0.9
    assert (
        np.mean(
            collect_sorted(
                embedding_components(embeddings, index=low_recall_index), "n_links"
            )
        )
        >= 0.9
    )


def test_falls_back_to_exact_search_even_when_dense_cluster_masks_low_recall(
    spark, monkeypatch
):
    rows = [
        (i, vector.tolist(), 0)
        for i, vector in enumerate(make_clustered_vectors([40] + [2] * 600, 0.1))
    ]
    monkeypatch.setattr(embedding_dedup, "GRAPH_ATTEMPTS", 1)
    monkeypatch.setattr(
        embedding_dedup,
        "_find_links",
        lambda points, cosine, _, scratch: embedding_dedup._brute_force_links(
            points.where("vec_id < 140"), cosine, scratch
        ),
    )
    result = embedding_components(table(spark, rows, SCHEMA), min_recall=0.5)
    assert collect_sorted(
        result, "vec_id", "n_links", "component_id"
    ) == cosine_components(rows, 0.98)
    assert result.first()[-2:] == (1.0, 40 * 39 + 1200)


def test_recall_is_null_without_true_edges_and_audit_expands_sample(spark):
    embeddings = table(
        spark,
        [
            (i, v.tolist(), 0)
            for i, v in enumerate(make_clustered_vectors([2] + [1] * 200, 0.1))
        ],
        SCHEMA,
    )
    assert embedding_components(embeddings.where("vec_id > 0")).first()[-2:] == (
        None,
        0,
    )
    assert embedding_components(embeddings, audit_queries=30).first()[-2:] == (1.0, 2)


def test_cell_size_is_bounded_for_similar_vectors_below_threshold(spark):
    rows = [
        (i, "", vector.tolist())
        for i, vector in enumerate(make_clustered_vectors([8000], 0.25))
    ]
    with ScratchSpace(spark) as scratch:
        points = table(spark, rows, "vec_id long, group string, vector array<double>")
        assert max(
            collect_sorted(
                overlapping_cells(
                    points, 512, 3, CosineThresholds(0.98, 0.92), scratch
                ),
                "count",
            )
        ) <= (512,)


def test_handles_invalid_vectors_mixed_labels_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e299], 1),
        (3, [1.0, 0.0], 1),
        (4, [1.0, 0.0], 2),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    result = embedding_components(
        with_clashing_columns(table(spark, rows, SCHEMA)), label="label"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [4, 5, 6, 7, *range(10, 22)]]
    duplicates = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    assert (
        collect_sorted(result, "vec_id", "n_links", "component_id", "kept")
        == duplicates + singletons
    )


def test_empty_table(spark):
    assert embedding_components(table(spark, [], SCHEMA)).isEmpty()
