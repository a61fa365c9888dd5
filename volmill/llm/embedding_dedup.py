"""Find near-duplicate embeddings using a flat proximity graph.

1. Deduplicate identical vectors into single points, and cluster the points into overlapping cells.
2. Build a graph with robust pruning for each shard (a cell, or a random partition of a dense cell).
3. Merge each point's adjacency lists across its shards.
4. Run a range search for every point over the shards of its cells, starting from their medoids.
5. Verify candidate pairs in double precision. Tasks emit only counts and spanning edges, never all pairs.
6. Measure recall by comparing sampled queries with all points. If recall is too low, retry with a wider index,
   and finally fall back to a blockwise brute-force comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from volmill.llm.arrays import parent_indices, concat_ranges, to_unit_vectors
from volmill.llm.columns import fingerprint
from volmill.llm.lookups import salted_join
from volmill.llm.vector_cells import CELL_KEY, CosineThresholds, overlapping_cells
from volmill.llm.vector_graph import (
    ROW_BATCH_SIZE,
    adjacency,
    build_graph,
    medoids,
    pair_cosines,
    range_search,
)
from volmill.models.batches import list_column
from volmill.operators.components import connected_components
from volmill.sources.scratch import ScratchSpace, materialize

POINT_KEY = ["hash", "check"]
LINK_SCHEMA = "node long, root long, n_found long"
# Search radius and minimum centroid separation, as multiples of the link distance threshold.
SEARCH_RADII = 1.25
CENTROID_RADII = 2.0
GRAPH_ATTEMPTS = 3
EXACT_BLOCK_SIZE = 1024
# The recall audit samples up to AUDIT_BATCHES query batches, stopping once MIN_LINKED_QUERIES queries have a link.
AUDIT_BATCHES = 8
MIN_LINKED_QUERIES = 100


@dataclass(frozen=True)
class GraphIndex:
    """Index parameters: points per shard, cells per point, edges per point in each shard, and search beam width."""

    shard_size: int = 512
    overlap: int = 3
    degree: int = 16
    beam: int = 24

    def widened(self) -> "GraphIndex":
        """Return parameters that improve recall at a higher cost."""
        return replace(
            self, overlap=self.overlap + 1, degree=self.degree + 8, beam=2 * self.beam
        )


def _cosine_at_radius(radius_factor: float, threshold: float) -> float:
    """Return the cosine similarity at a multiple of the threshold distance, minus a float32 rounding margin."""
    return 1 - radius_factor**2 * (1 - threshold) - 1e-5


def _prepare_vectors(embeddings: DataFrame, label: str | None) -> DataFrame:
    """Return one row per id with its comparison ``group`` and its ``vector``, which is null for invalid input."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    input_struct = F.struct(
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("raw"),
        (F.col(label).cast("string") if label else F.lit("")).alias("label"),
    )
    deduped = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(input_struct).alias("given")
    )
    is_valid = F.expr(
        "label IS NOT NULL AND forall(raw, x -> abs(x) < double('inf')) AND exists(raw, x -> x <> 0)"
    )
    return (
        deduped.where("vec_id IS NOT NULL")
        .select("vec_id", "given.*")
        .withColumns(
            {
                "group": F.concat_ws(":", F.size("raw"), "label"),
                "vector": F.when(is_valid, F.col("raw")),
            }
        )
        .withColumns(fingerprint("group", "raw"))
        .drop("raw", "label")
    )


def _build_neighbour_graph(
    shards: DataFrame, threshold: float, index: GraphIndex
) -> DataFrame:
    """Build a proximity graph per shard and merge each point's ``neighbours`` across shards."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        vectors = to_unit_vectors(shard["vector"]).astype(np.float32)
        ids = shard["vec_id"].to_numpy()
        graph = build_graph(
            vectors,
            medoids(vectors, _cosine_at_radius(CENTROID_RADII, threshold)),
            index.degree,
            index.beam,
        )
        source, slot = np.nonzero(graph >= 0)
        return pa.table(
            {
                "vec_id": ids,
                "neighbours": list_column(
                    source, pa.array(ids[graph[source, slot]]), len(ids)
                ),
            }
        )

    shard_graphs = shards.groupBy(*CELL_KEY, "part").applyInArrow(
        build_shard_graph, "vec_id long, neighbours array<long>"
    )
    merged_neighbours = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("neighbours")))
    )
    return shard_graphs.groupBy("vec_id").agg(merged_neighbours.alias("neighbours"))


def _shard_subgraph(shard: pa.Table) -> np.ndarray:
    """Return the adjacency lists of the merged graph, restricted to edges with both endpoints in the shard."""
    targets = (
        pc.index_in(pc.list_flatten(shard["neighbours"]), shard["vec_id"])
        .fill_null(-1)
        .to_numpy()
    )
    sources = parent_indices(pc.list_value_length(shard["neighbours"]).to_numpy())[
        targets >= 0
    ]
    return adjacency(
        sources,
        targets[targets >= 0],
        shard.num_rows,
        np.bincount(sources).max(initial=1),
    )


def _earlier_cells(members: pa.Table, cell: int) -> np.ndarray:
    """Return one row per member listing its cell ids less than ``cell``, padded with ``cell``."""
    counts = pc.list_value_length(members["cells"]).to_numpy()
    cells = np.full((members.num_rows, counts.max()), cell)
    cells[parent_indices(counts), concat_ranges(0, counts)] = np.minimum(
        pc.list_flatten(members["cells"]).to_numpy(), cell
    )
    return cells


def _union_components(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Merge linked components in place (union-find), pointing each vertex at the smallest vertex in its component."""
    while (roots_differ := roots[one] != roots[other]).any():
        one = roots[one[roots_differ]]
        other = roots[other[roots_differ]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _record_links(
    n_found: np.ndarray,
    roots: np.ndarray,
    copies: np.ndarray,
    one: np.ndarray,
    other: np.ndarray,
) -> None:
    np.add.at(
        n_found, np.concatenate([one, other]), copies[np.concatenate([other, one])]
    )
    _union_components(roots, one, other)


def _search_shard(
    key: tuple[pa.Scalar, ...], members: pa.Table, threshold: float, beam: int
) -> pa.Table:
    """Search a shard with queries from one partition of its cell. Count each pair only in its first shared cell."""
    _, cell, target_part, query_part = (value.as_py() for value in key)
    members = members.sort_by("vec_id")
    unit_vectors = to_unit_vectors(members["vector"])
    copies = members["copies"].to_numpy()
    parts = members["part"].to_numpy()
    shard = np.flatnonzero(parts == target_part)
    queries = np.flatnonzero(parts == query_part)
    n_found = np.zeros(len(unit_vectors), np.int64)
    roots = np.arange(len(unit_vectors))
    earlier_cells = _earlier_cells(members, cell)
    if len(shard):
        shard_vectors = unit_vectors[shard].astype(np.float32)
        graph = _shard_subgraph(members.take(shard))
        entry_points = medoids(
            shard_vectors, _cosine_at_radius(CENTROID_RADII, threshold)
        )
        min_cosine = _cosine_at_radius(SEARCH_RADII, threshold)
        for batch in np.split(
            queries, range(ROW_BATCH_SIZE, len(queries), ROW_BATCH_SIZE)
        ):
            query, vertex = range_search(
                unit_vectors[batch].astype(np.float32),
                shard_vectors,
                graph,
                entry_points,
                beam,
                min_cosine,
            )
            src, dst = batch[query], shard[vertex]
            is_canonical = (src < dst) | (target_part != query_part)
            for cells in earlier_cells.T:
                is_canonical &= (cells[src] == cell) | (
                    cells[src, None] != earlier_cells[dst]
                ).all(axis=1)
            src, dst = src[is_canonical], dst[is_canonical]
            is_link = pair_cosines(unit_vectors, src, unit_vectors, dst) >= threshold
            _record_links(n_found, roots, copies, src[is_link], dst[is_link])
    ids = members["vec_id"].to_numpy()
    return pa.table({"node": ids, "root": ids[roots], "n_found": n_found}).filter(
        n_found > 0
    )


def _assign_parts(members: DataFrame, size: int) -> DataFrame:
    partition_cols = {
        "n_parts": F.ceil(F.col("count") / size),
        "draw": F.xxhash64("vec_id", "cell"),
    }
    return (
        members.where("count > 1")
        .withColumns(partition_cols)
        .withColumn("part", F.pmod("draw", "n_parts"))
    )


def _group_by_part_pair(partitioned: DataFrame) -> GroupedData:
    return (
        partitioned.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        )
        .withColumns(
            {
                "searched": F.greatest("part", "other"),
                "asking": F.least("part", "other"),
            }
        )
        .groupBy(*CELL_KEY, "searched", "asking")
    )


def _find_links(
    points: DataFrame, threshold: float, index: GraphIndex, scratch: ScratchSpace
) -> DataFrame:
    """Search the graph index. Return the link count ``n_found`` and local component ``root`` per point and search."""
    thresholds = CosineThresholds(
        threshold, _cosine_at_radius(CENTROID_RADII, threshold)
    )
    members = overlapping_cells(
        points, index.shard_size, index.overlap, thresholds, scratch
    )

    def search_part_pair(key: tuple[pa.Scalar, ...], part_pair: pa.Table) -> pa.Table:
        return _search_shard(key, part_pair, threshold, index.beam)

    partitioned = scratch.table(_assign_parts(members, index.shard_size)).join(
        points.drop("group"), "vec_id"
    )
    graph = scratch.table(
        _build_neighbour_graph(
            partitioned.select(*CELL_KEY, "part", "vec_id", "vector", "draw"),
            threshold,
            index,
        )
    )
    return scratch.table(
        _group_by_part_pair(partitioned.join(graph, "vec_id")).applyInArrow(
            search_part_pair, LINK_SCHEMA
        )
    )


def _brute_force_links(
    points: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Find every link by comparing all pairs. Takes quadratic time, but the size of each task is bounded."""

    def compare_part_pair(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        members = members.sort_by("vec_id")
        unit_vectors = to_unit_vectors(members["vector"])
        ids, copies, parts = (
            members[name].to_numpy() for name in ("vec_id", "copies", "part")
        )
        left, right = (np.flatnonzero(parts == part.as_py()) for part in key[-2:])
        is_link = unit_vectors[left] @ unit_vectors[right].T >= threshold
        src, dst = np.nonzero(np.triu(is_link, 1) if key[-2] == key[-1] else is_link)
        n_found = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        _record_links(n_found, roots, copies, left[src], right[dst])
        return pa.table({"node": ids, "root": ids[roots], "n_found": n_found}).filter(
            n_found > 0
        )

    members = salted_join(
        points, points.groupBy("group").count(), ["group"], "vec_id"
    ).withColumn("cell", F.lit(0))
    return scratch.table(
        _group_by_part_pair(_assign_parts(members, EXACT_BLOCK_SIZE)).applyInArrow(
            compare_part_pair, LINK_SCHEMA
        )
    )


class _RecallAudit(NamedTuple):
    """The lower of micro- and macro-averaged recall (None if no query has a link), and the number of true links."""

    recall: float | None
    n_links: int


def _count_true_links(
    points: DataFrame, queries: pa.Table, threshold: float
) -> np.ndarray:
    """Count each query's ground-truth links, excluding its exact duplicates."""
    groups = queries["group"].to_numpy()
    indices_by_group = {group: np.flatnonzero(groups == group) for group in set(groups)}
    queries_by_group = {
        group: (indices, to_unit_vectors(queries["vector"].take(indices)))
        for group, indices in indices_by_group.items()
    }
    broadcast_queries = points.sparkSession.sparkContext.broadcast(queries_by_group)
    n_queries = queries.num_rows

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_matches = np.zeros(n_queries, np.int64)
        for batch in batches:
            for group in broadcast_queries.value.keys() & set(
                batch["group"].unique().to_pylist()
            ):
                indices, vectors = broadcast_queries.value[group]
                for block in pa.table(
                    batch.filter(pc.field("group") == group)
                ).to_batches(ROW_BATCH_SIZE):
                    n_matches[indices] += (
                        vectors @ to_unit_vectors(block["vector"]).T >= threshold
                    ) @ block["copies"].to_numpy()
        yield pa.record_batch(
            {"query": np.flatnonzero(n_matches), "n": n_matches[n_matches > 0]}
        )

    totals = dict(
        points.mapInArrow(count_matches, "query long, n long")
        .groupBy("query")
        .sum("n")
        .collect()
    )
    return np.maximum(
        [totals.get(query, 0) for query in range(n_queries)]
        - queries["copies"].to_numpy(),
        0,
    )


def _audit_recall(
    points: DataFrame, link_counts: DataFrame, threshold: float, n_queries: int
) -> _RecallAudit:
    """Estimate recall against brute-force ground truth, sampling the points with the smallest id hashes."""
    remaining = (
        points.join(link_counts, "vec_id", "left")
        .fillna({"n_found": 0})
        .withColumn("draw", F.xxhash64("vec_id"))
    )
    n_true = n_found = np.empty(0)
    for _ in range(AUDIT_BATCHES):
        queries = remaining.orderBy("draw").limit(n_queries).toArrow()
        true_counts = _count_true_links(points, queries, threshold)
        n_true = np.append(n_true, true_counts[true_counts > 0])
        n_found = np.append(
            n_found,
            np.minimum(queries["n_found"].to_numpy(), true_counts)[true_counts > 0],
        )
        if len(n_true) >= MIN_LINKED_QUERIES or queries.num_rows < n_queries:
            break
        remaining = remaining.where(F.col("draw") > pc.max(queries["draw"]).as_py())
    recall = (
        float(min(n_found.sum() / n_true.sum(), (n_found / n_true).mean()))
        if len(n_true)
        else None
    )
    return _RecallAudit(recall, int(n_true.sum()))


def _found(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("node").alias("vec_id")).agg(
        F.sum("n_found").alias("n_found")
    )


def _iter_search_attempts(
    points: DataFrame, threshold: float, index: GraphIndex, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    for _ in range(GRAPH_ATTEMPTS):
        yield _find_links(points, threshold, index, scratch)
        index = index.widened()
    yield _brute_force_links(points, threshold, scratch)


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.98,
    label: str | None = None,
    index: GraphIndex = GraphIndex(),
    min_recall: float = 0.9,
    audit_queries: int = 2048,
) -> DataFrame:
    """Link vectors with cosine similarity at or above the threshold, optionally grouped by the ``label`` column.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its connected component),
    ``kept`` (true for that id) and the run's ``audited_recall``. There are no false positives, but links may be missed.
    Recall is measured by comparing batches of ``audit_queries`` points with all others, and is the lower of per-link
    and mean per-point recall. It is based on ``audited_links`` true links and is null if there are none. Otherwise it is
    at least ``min_recall``, since a low-recall index is widened twice before falling back to brute force.

    An ``embedding`` gets no links if it is null, empty or all zeros, contains a null or non-finite element, or has
    a null label. Identical vectors always link, and vectors of different dimensions never do. Rows with the same
    id are deduplicated to their maximum vector, and rows with a null id are dropped.
    """
    with ScratchSpace(embeddings.sparkSession) as scratch:
        vectors = scratch.table(_prepare_vectors(embeddings, label))
        value_aggs = [F.any_value(name).alias(name) for name in ("group", "vector")]
        distinct = scratch.table(
            vectors.where("vector IS NOT NULL")
            .groupBy(POINT_KEY)
            .agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("copies"),
                *value_aggs,
            )
        )
        points = distinct.drop(*POINT_KEY)
        for links in _iter_search_attempts(points, threshold, index, scratch):
            audit = _audit_recall(points, _found(links), threshold, audit_queries)
            if audit.recall is None or audit.recall >= min_recall:
                break

        roots = connected_components(links.drop("n_found")).toDF("vec_id", "root")
        joined = distinct.join(_found(links), "vec_id", "left").join(
            roots, "vec_id", "left"
        )
        point_components = joined.selectExpr(
            *POINT_KEY, "copies - 1 + nvl(n_found, 0) AS n", "nvl(root, vec_id) AS root"
        )
        return materialize(
            vectors.join(scratch.table(point_components), POINT_KEY, "left")
            .selectExpr(
                "vec_id", "nvl(n, 0) AS n_links", "nvl(root, vec_id) AS component_id"
            )
            .withColumn("kept", F.expr("vec_id = component_id"))
            .withColumn("audited_recall", F.lit(audit.recall).cast("double"))
            .withColumn("audited_links", F.lit(audit.n_links).cast("long"))
        )
