"""Tests for the metric-space Jaccard similarity join on shingle sets."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import components, shingle_components
from tests.llm.corpora import (
    documents,
    random_text,
    collect_sorted,
    table,
    with_clashing_columns,
    words,
)
from volmill.llm import jaccard_join
from volmill.llm.jaccard_join import TILE_KEY, drop_near_duplicates, jaccard_components
from volmill.llm.passage_groups import passage_groups
from volmill.llm.voronoi import Sets, join_region, regions, select_centres
from volmill.sources.scratch import ScratchSpace

THRESHOLD = Fraction(4, 5)


def corpus():
    """Generate near-duplicate clusters around the threshold, a sliding-window chain and mostly boilerplate texts."""
    rng, texts = random.Random(5), []
    for seed, n_copies in enumerate([2, 2, 3, 5, 20, 120]):
        for _ in range(n_copies):
            tokens = words(seed, 150)
            for _ in range(rng.randint(0, 5)):
                tokens[rng.randrange(0, 150, 10)] = rng.choice(
                    ["", "x", "y", str(rng.random())]
                )
            texts.append(" ".join(tokens))
    texts += [
        " ".join(words(10, 1200)[start : start + 100])
        for start in rng.sample(range(1100), 200)
    ]
    texts += [
        f"{random_text(20, 100)} {random_text(100 + i, i % 30)}" for i in range(60)
    ]
    texts += [random_text(200 + i, i % 9) for i in range(60)]
    return list(zip(rng.sample(range(-100, 10_000), len(texts)), texts))


def make_boilerplate_corpus(n_docs, n_stock=60):
    """Generate documents of five boilerplate paragraphs each, so many pairs overlap but few are near-duplicates."""
    rng = random.Random(7)
    paragraphs = [random_text(1000 + i, 40) for i in range(n_stock)]
    return [(doc_id, "\n".join(rng.sample(paragraphs, 5))) for doc_id in range(n_docs)]


def make_overlapping_sets(seed, n_sets, n_stock):
    """Return sets built from integer ranges with a few values dropped, and the index pairs that meet the threshold."""
    rng = random.Random(seed)
    range_pool = [range(100 * i, 100 * i + rng.randint(5, 40)) for i in range(n_stock)]
    samples = (rng.sample(range_pool, rng.randint(4, 6)) for _ in range(n_sets))
    raw_sets = [
        {value for span in sample for value in span if rng.random() > 0.002}
        for sample in samples
    ]
    pairs = combinations(enumerate(raw_sets), 2)
    return raw_sets, [
        (a, b)
        for (a, left), (b, right) in pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    ]


def as_hashes(numbers):
    return np.array(list(numbers), np.uint64).tobytes()


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of full set comparisons made by each ``Sets.overlaps`` call in this process."""
    counts, original_overlaps = [], Sets.overlaps

    def overlaps_spy(sets, pivots, rows):
        counts.append(len(pivots) * len(rows))
        return original_overlaps(sets, pivots, rows)

    monkeypatch.setattr(Sets, "overlaps", overlaps_spy)
    return counts


@pytest.mark.parametrize(
    "percent, n_words, capacity", [(80, 5, 256), (80, 5, 12), (50, 2, 40)]
)
def test_components_match_brute_force(spark, percent, n_words, capacity):
    result = jaccard_components(
        documents(spark, corpus()), percent / 100, n_words, capacity
    )
    assert collect_sorted(result, "*") == shingle_components(corpus(), percent, n_words)


@pytest.mark.parametrize("seed", range(5))
def test_every_similar_pair_shares_a_region(seed):
    rng = random.Random(seed)
    threshold = Fraction(4, 5)
    raw_sets = [
        set(range(start, start + rng.randint(36, 45)))
        for start in rng.sample(range(900), 300)
    ]
    sets = Sets.of(
        [len(s) for s in raw_sets],
        [np.array(list(s), np.uint64).tobytes() for s in raw_sets],
    )
    pairs = combinations(enumerate(raw_sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if len(left & right) >= threshold * len(left | right)
    ]

    distances, _ = sets.compare(np.arange(40), np.arange(300), threshold)
    membership = regions(distances[select_centres(distances[:, :40], 0.2)], 0.2)
    assert membership.sum(axis=1).max() < 200
    assert all((membership[:, a] & membership[:, b]).any() for a, b in edges)
    assert dict(enumerate(join_region(sets, threshold))) == components(
        range(300), edges
    )


@pytest.mark.parametrize("n_stock", [12, 30, 60])
def test_pivots_prune_most_pairs_without_false_negatives(comparisons, n_stock):
    raw_sets, edges = make_overlapping_sets(n_stock, 500, n_stock)
    roots = join_region(
        Sets.of([*map(len, raw_sets)], [*map(as_hashes, raw_sets)]), THRESHOLD
    )
    assert dict(enumerate(roots)) == components(range(500), edges)
    assert sum(comparisons) < 500 * 499 / 2 * (0.5 if n_stock == 12 else 0.1)


def test_every_similar_pair_shares_a_passage_group_with_its_full_intersection(spark):
    raw_sets, edges = make_overlapping_sets(1, 400, 14)
    rows = [
        (0, doc_id, len(shingles), as_hashes(shingles))
        for doc_id, shingles in enumerate(raw_sets)
    ]
    members = table(
        spark, rows, "region long, doc_id long, n_shingles long, shared binary"
    )
    groups_by_doc = {}
    with ScratchSpace(spark) as scratch:
        for row in passage_groups(members, THRESHOLD, scratch).collect():
            groups_by_doc.setdefault(row.doc_id, {})[row.passage_group] = set(
                np.frombuffer(row.shared, np.uint64).tolist()
            )
    assert len(edges) > 100
    for a, b in edges:
        assert raw_sets[a] & raw_sets[b] in [
            groups_by_doc[a][group] & groups_by_doc[b][group]
            for group in groups_by_doc[a].keys() & groups_by_doc[b]
        ]


def test_components_match_brute_force_on_boilerplate(spark):
    rows = make_boilerplate_corpus(600, n_stock=16)
    rows += [
        (1000 + doc_id, text.split(" ", 30 + doc_id % 20)[-1])
        for doc_id, text in rows[:100]
    ]
    assert collect_sorted(
        jaccard_components(documents(spark, rows), capacity=16), "*"
    ) == shingle_components(rows)


def test_join_cost_scales_linearly_on_boilerplate(spark, monkeypatch, comparisons):
    original_join_tiles = jaccard_join._join_tiles
    costs = []

    def join_tiles_spy(tiles, threshold):
        comparisons.clear()
        by_tile = tiles.groupBy(TILE_KEY).agg(
            F.collect_list(F.struct("doc_id", "n_shingles", "shared"))
        )
        for *_, members in by_tile.collect():
            _, sizes, hashes = zip(*sorted(members))
            join_region(Sets.of(sizes, hashes), threshold)
        costs.append(np.array([tiles.count(), sum(comparisons)]))
        return original_join_tiles(tiles, threshold)

    monkeypatch.setattr(jaccard_join, "_join_tiles", join_tiles_spy)
    for n_docs in (2000, 4000):
        jaccard_components(documents(spark, make_boilerplate_corpus(n_docs)))
    assert (costs[1] <= 2.5 * costs[0]).all(), costs


def test_handles_threshold_boundary_casing_whitespace_and_edge_cases(spark):
    letters = "a b c d e f g h i"
    long_text = random_text(1, 100_000)
    rows = [
        (1, letters),
        (2, letters[:-2].upper().replace(" ", "\t\x0b \r\n")),
        (3, letters[:-4]),
        (4, "É x"),
        (5, "é x"),
        (6, " é  X "),
        (7, "é x"),
        (8, None),
        (9, " "),
        (9, " "),
        (10, long_text),
        (11, f"{long_text} more"),
        (None, letters),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    actual = collect_sorted(jaccard_components(docs), "*")
    assert actual == shingle_components(rows[:-1])
    assert [row[2] for row in actual] == [1, 1, 3, 4, 5, 5, 7, 8, 9, 10, 10]

    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted(deduped, "doc_id") == [
        (doc_id,) for doc_id in (1, 3, 4, 5, 7, 8, 9, 10, None)
    ]


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
