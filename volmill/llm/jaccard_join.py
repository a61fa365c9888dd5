"""Group near-duplicate documents into connected components using an exact metric-space join on word shingle sets.

Unrelated documents are all at Jaccard distance 1 from any pivot, so pivots alone cannot partition a corpus. The
initial regions therefore come from a lossless prefix filter and are then refined with pivots:

1. Count shingles across the corpus. A document with too many shingles unique to it cannot link to any other.
2. Form the initial regions by connecting documents on their rarest shingles, since linked documents must share one.
3. Recursively split large regions into Voronoi cells around pivots, replicating documents near a boundary into
   window regions.
4. If pivots do not shrink a large region, regroup it by shared passages and continue splitting each group. Only
   if that would cost more, cover it with tiles, each a pair of partitions.
5. Join each small region or tile in a single task, using the same recursive split.

Every link is verified by comparing the two full sets. Shingles are represented by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from volmill.llm.arrays import (
    GOLDEN,
    byte_view,
    is_new,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    split_words,
)
from volmill.llm.blocks import Blocks, corpus_counts
from volmill.llm.columns import MAX_ID, select_id_and_text, unpack_row, wrapped
from volmill.llm.passage_groups import passage_groups
from volmill.llm.shared_ids import split_by_shared_id
from volmill.llm.voronoi import (
    MIN_SHRINKAGE,
    PIVOTS_PER_SPLIT,
    Sets,
    join_region,
    regions,
    select_centres,
)
from volmill.models.batches import list_column
from volmill.operators.components import connected_components
from volmill.sources.scratch import ScratchSpace, materialize

SLICE_BYTES = 1 << 18
# A document's load is its shingle count divided by this value, rounded up.
SHINGLES_PER_LOAD_UNIT = 4096
# Up to this many partitions, tiling replicates each document so few times that regrouping is not worth the cost.
MAX_DIRECT_TILE_PARTS = 4

SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "centrality": pa.float64(),
    }
)
MEMBER_COLUMNS = ["region", "doc_id", "n_shingles", "shared", "centrality"]
SPLIT_SCHEMA = (
    "region long, doc_id long, n_shingles long, shared binary, centrality double, load long, "
    "cells array<long>, core_cells array<long>, linked array<long>"
)
TILE_KEY = ["region", "low_part", "high_part"]


def shingle_sets(docs: pa.Table, n_words: int) -> Iterator[np.ndarray]:
    """Yield each document's sorted, distinct shingle hashes. A text shorter than ``n_words`` forms one shingle."""
    for batch in slice_batches(docs.to_batches(), "text", SLICE_BYTES):
        words = split_words(*byte_view(batch["text"]))
        lengths = np.diff(words.offsets)
        counts = np.where(lengths > 0, np.maximum(lengths - n_words + 1, 1), 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        widths = np.repeat(lengths, counts)
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(n_words):
            hashes = mix64(
                hashes * GOLDEN
                + words.hashes.take(starts + i, mode="clip") * (i < widths)
            )
        for doc_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
            doc_hashes.sort()
            yield doc_hashes[is_new(doc_hashes)]


def _dedup_by_id(docs: DataFrame) -> DataFrame:
    unique_id_rows, duplicate_id_rows = split_by_shared_id(
        select_id_and_text(docs).where("doc_id IS NOT NULL")
    )
    return unique_id_rows.union(duplicate_id_rows.groupBy("doc_id").agg(F.max("text")))


def _summarize_shingle_set(
    shingles: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> dict:
    """Return a set's size and, if it can link, its shared shingles, rarest-first prefix and mean log frequency."""
    is_shared = counts > 1
    overlap_slack = (
        is_shared.sum()
        + (-len(shingles) * threshold.numerator) // threshold.denominator
    )
    if overlap_slack < 0 or not len(shingles):
        return {"n_shingles": len(shingles)}
    shared = shingles[is_shared]
    return {
        "n_shingles": len(shingles),
        "shared": shared.tobytes(),
        "prefix": shared[
            np.argsort(counts[is_shared], kind="stable")[: overlap_slack + 1]
        ].view(np.int64),
        "centrality": np.log(counts).mean(),
    }


def _build_shingle_sets(
    docs: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    blocks = Blocks.of(_dedup_by_id(docs), ["doc_id"])
    n_buckets = blocks.count

    def summarize_block(texts: pa.Table, block_counts: pa.Table) -> pa.Table:
        sets = list(shingle_sets(texts, n_words))
        counts = np.split(
            corpus_counts(np.concatenate(sets), block_counts, n_buckets),
            lengths_to_offsets([*map(len, sets)])[1:-1],
        )
        summaries = pa.Table.from_pylist(
            [_summarize_shingle_set(*pair, threshold) for pair in zip(sets, counts)],
            SHINGLE_SET_SCHEMA,
        )
        return summaries.set_column(0, "doc_id", texts["doc_id"])

    shingle_counts = blocks.count_keys(
        lambda texts: np.concatenate([*shingle_sets(texts, n_words)])
    )
    return blocks.receive(
        shingle_counts, summarize_block, from_arrow_schema(SHINGLE_SET_SCHEMA)
    )


def _pairs_to_edges(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(
        F.greatest(one, other).alias("node"), F.least(one, other).alias("root")
    )


def _assign_initial_regions(
    sets: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Assign candidate documents to regions so that no link crosses a region boundary.

    The rarest shingle that two linked sets share is in both their prefixes. From that position on, each has enough
    shingles to link with the hub, the smallest set with that shingle in its prefix (Xiao et al., "Efficient Similarity
    Joins for Near Duplicate Detection", 2008). One edge from each prefix entry to its hub therefore connects them.
    """
    prefix_entries = sets.select(
        "doc_id",
        "n_shingles",
        F.expr("length(shared) div 8 AS n_shared"),
        F.posexplode("prefix").alias("i", "shingle"),
    )
    hubs = prefix_entries.groupBy("shingle").agg(
        F.min(F.struct("n_shingles", "doc_id")).alias("hub")
    )
    num, den = threshold.as_integer_ratio()
    candidate_pairs = prefix_entries.join(scratch.table(hubs), "shingle").where(
        f"{num + den} * (n_shared - i) >= {num} * (n_shingles + hub.n_shingles)"
    )
    roots = connected_components(
        _pairs_to_edges(candidate_pairs, "doc_id", "hub.doc_id")
    )
    assignments = roots.union(roots.select("root", "root").distinct()).toDF(
        "doc_id", "region"
    )
    initial_state = {"is_core": F.lit(False), "parent_load": F.lit(MAX_ID)}
    return (
        sets.join(assignments, "doc_id")
        .select(*MEMBER_COLUMNS)
        .withColumns(initial_state)
    )


def _hash_part(count: Column | int) -> Column:
    return F.pmod(F.xxhash64("region", "doc_id"), F.lit(count))


def _load_aggregates() -> list[Column]:
    load = F.ceil(F.col("n_shingles") / SHINGLES_PER_LOAD_UNIT)
    return [
        F.sum(load).alias("load"),
        F.sum(F.when(~F.col("is_core"), load)).alias("loose_load"),
    ]


def _region_loads(members: DataFrame, capacity: int) -> DataFrame:
    """Return the load and next ``step`` (split, regroup or tile) of each region not yet known to be connected."""
    step = (
        F.when(
            F.col("load").between(capacity + 1, MIN_SHRINKAGE * F.col("parent_load")),
            "split",
        )
        .when(F.col("loose_load") > MAX_DIRECT_TILE_PARTS * capacity, "regroup")
        .otherwise("tile")
    )
    return (
        members.groupBy("region")
        .agg(
            *_load_aggregates(),
            F.min("parent_load").alias("parent_load"),
            F.count("*").alias("n_members"),
        )
        .where("loose_load > 0 AND n_members > 1")
        .select("region", "load", "loose_load", step.alias("step"))
    )


def _split(members: DataFrame, capacity: int, threshold: Fraction) -> DataFrame:
    """Return each member with its Voronoi ``cells`` and ``linked`` pivots. Regions are salted into slices.

    Half of the pivots are random and half are chosen by centrality, which among near-duplicates favours those closest
    to the original. ``core_cells`` lists the cells where the member is connected to the centre through pivots.
    """

    def assign_cells(docs: pa.Table, pivots: pa.Table) -> pa.Table:
        pivots = pivots.sort_by([("centrality", "descending"), ("doc_id", "ascending")])
        sets = Sets.of(
            *(
                pivots[name].to_pylist() + docs[name].to_pylist()
                for name in ("n_shingles", "shared")
            )
        )
        rows = np.arange(len(sets.sizes))
        n_pivots = pivots.num_rows
        radius = float(1 - threshold)
        distances, is_linked = sets.compare(rows[:n_pivots], rows, threshold)
        centres = select_centres(distances[:, :n_pivots], radius)
        is_connected = np.linalg.matrix_power(
            is_linked[:, :n_pivots] | np.eye(n_pivots, dtype=bool), n_pivots
        )

        def mask_to_lists(mask: np.ndarray, values: np.ndarray) -> pa.Array:
            doc_idx, value_idx = np.nonzero(mask[:, n_pivots:].T)
            return list_column(doc_idx, pa.array(values[value_idx]), docs.num_rows)

        cell_ids = np.arange(len(centres) + 1)
        return (
            docs.drop_columns("slice")
            .append_column(
                "cells", mask_to_lists(regions(distances[centres], radius), cell_ids)
            )
            .append_column(
                "core_cells", mask_to_lists(is_connected[centres] @ is_linked, cell_ids)
            )
            .append_column(
                "linked", mask_to_lists(is_linked, pivots["doc_id"].to_numpy())
            )
        )

    n_slices = F.ceil(F.col("load") / capacity)
    stratum = _hash_part(PIVOTS_PER_SPLIT)
    pivot_priority = F.struct(
        F.col("centrality") * (stratum % 2), F.xxhash64("doc_id", "region")
    )
    pivots = (
        members.groupBy(F.col("region").alias("pivot_region"), "load", stratum)
        .agg(F.max_by(F.struct(*MEMBER_COLUMNS[1:]), pivot_priority).alias("pivot"))
        .select(
            "pivot_region",
            "pivot.*",
            F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("slice"),
        )
    )
    salted = members.select(
        *MEMBER_COLUMNS, "load", _hash_part(n_slices).alias("slice")
    ).groupBy("region", "slice")
    return salted.cogroup(pivots.groupBy("pivot_region", "slice")).applyInArrow(
        assign_cells, SPLIT_SCHEMA
    )


def _explode_cells(cell_assignments: DataFrame) -> DataFrame:
    return cell_assignments.withColumn("cell", F.explode("cells")).select(
        F.xxhash64("region", "cell").alias("region"),
        *MEMBER_COLUMNS[1:],
        F.expr("array_contains(core_cells, cell) AS is_core"),
        F.col("load").alias("parent_load"),
    )


def _regroup(
    members: DataFrame, capacity: int, threshold: Fraction, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Regroup regions by shared passages. Return the regrouped members and those of dense regions to tile instead.

    A region is regrouped only if all its groups are substantially smaller and tiling them takes fewer rows in total.
    """
    groups = passage_groups(members, threshold, scratch)
    load = F.col("load")
    non_core_load = F.col("loose_load")
    tile_rows = F.greatest(load, non_core_load / capacity * (2 * load - non_core_load))
    is_dense = (F.sum(tile_rows) >= F.min("rows_before")) | (
        F.max(load) > MIN_SHRINKAGE * F.min("load_before")
    )
    dense_regions = scratch.table(
        groups.groupBy(
            "region",
            "passage_group",
            load.alias("load_before"),
            tile_rows.alias("rows_before"),
        )
        .agg(*_load_aggregates())
        .where("loose_load > 0")
        .groupBy("region")
        .agg(is_dense.alias("is_dense"))
        .where("is_dense")
    )
    regrouped = groups.join(dense_regions, "region", "left_anti").select(
        F.col("passage_group").alias("region"),
        *MEMBER_COLUMNS[1:],
        "is_core",
        F.lit(MAX_ID).alias("parent_load"),
    )
    return regrouped, members.join(dense_regions, "region", "left_semi")


def _build_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Partition each region and pair the partitions, skipping core-core pairs. A region within capacity is one tile."""
    n_non_core, n_core = (
        F.ceil(F.expr(load) / capacity) for load in ("loose_load", "load - loose_load")
    )
    part = F.when(F.col("is_core"), n_non_core + _hash_part(n_core)).otherwise(
        _hash_part(n_non_core)
    )
    n_partners = F.when(F.col("is_core"), n_non_core).otherwise(n_non_core + n_core)
    return (
        members.withColumn("part", part)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .where((F.col("part") != F.col("partner")) | (n_non_core + n_core == 1))
        .withColumns(
            {
                "low_part": F.least("part", "partner"),
                "high_part": F.greatest("part", "partner"),
            }
        )
        .select(*TILE_KEY, "doc_id", "n_shingles", "shared")
    )


def _join_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join each tile and return an edge from each document to the smallest id in its component in that tile."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "shared", SLICE_BYTES)
            for row in batch.to_pylist()
        )
        for _, tile in groupby(rows, itemgetter(*TILE_KEY)):
            ids, sizes, hashes = zip(
                *map(itemgetter("doc_id", "n_shingles", "shared"), tile)
            )
            nodes = np.array(ids)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[join_region(Sets.of(sizes, hashes), threshold)],
                }
            )

    return (
        tiles.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "doc_id")
        .mapInArrow(join_partition, "node long, root long")
    )


def _find_links(
    members: DataFrame, capacity: int, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return edges with the same connected components as the full similarity graph."""
    edges, tiles, pending = [], [], [members]
    while pending:
        members = reduce(DataFrame.unionByName, pending)
        pending = []
        loads = scratch.table(_region_loads(members, capacity))
        steps = loads.agg(F.collect_set("step")).first()[0]
        tiles.append(
            _build_tiles(members.join(loads.where("step = 'tile'"), "region"), capacity)
        )
        if "split" in steps:
            cell_assignments = scratch.table(
                _split(
                    members.join(loads.where("step = 'split'"), "region"),
                    capacity,
                    threshold,
                )
            )
            edges.append(
                _pairs_to_edges(
                    cell_assignments.withColumn("pivot", F.explode("linked")),
                    "doc_id",
                    "pivot",
                )
            )
            pending.append(_explode_cells(cell_assignments))
        if "regroup" in steps:
            to_regroup = members.join(loads.where("step = 'regroup'"), "region")
            regrouped, dense_members = _regroup(
                to_regroup, capacity, threshold, scratch
            )
            tiles.append(_build_tiles(dense_members, capacity))
            pending.append(regrouped)
    return reduce(
        DataFrame.union, edges, _join_tiles(reduce(DataFrame.union, tiles), threshold)
    )


def jaccard_components(
    docs: DataFrame, threshold: float = 0.8, n_words: int = 5, capacity: int = 256
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Text is split on ASCII whitespace, and A to Z are lowercased. Two documents link if the Jaccard similarity of
    their sets of ``n_words``-word shingles is at least the threshold. ``capacity`` is the number of typical-length
    documents in a region or partition that is joined in a single task; it does not affect the result.

    A null or blank text has no shingles and no links. Rows with the same id are deduplicated to their maximum
    text, and rows with a null id are dropped. A long text is shingled by a single task, which takes about 30 times
    its size in memory.
    """
    if not 0 < threshold <= 1 or min(n_words, capacity) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and n_words and capacity be at least 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with ScratchSpace(docs.sparkSession) as scratch:
        sets = scratch.table(_build_shingle_sets(docs, n_words, exact_threshold))
        members = scratch.table(
            _assign_initial_regions(
                sets.where("shared IS NOT NULL"), exact_threshold, scratch
            )
        )
        roots = connected_components(
            _find_links(members, capacity, exact_threshold, scratch)
        ).toDF("doc_id", "root")
        component = F.coalesce("root", "doc_id").alias("component_id")
        return materialize(
            sets.join(roots, "doc_id", "left").select("doc_id", "n_shingles", component)
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n_words: int = 5
) -> DataFrame:
    """Keep the full row with the smallest id in each component, breaking ties by text and then source, descending.

    Rows with a null id belong to no component and are all kept.
    """
    representatives = jaccard_components(docs, threshold, n_words).where(
        "doc_id = component_id"
    )
    rows = docs.select(wrapped(), F.col("doc_id").cast("long"))
    unique_id_rows, duplicate_id_rows = split_by_shared_id(
        rows.where("doc_id IS NOT NULL")
    )
    order_cols = [
        F.desc(f"row.{name}") for name in ("text", "source") if name in docs.columns
    ]
    id_window = Window.partitionBy("doc_id").orderBy(order_cols)
    deduped = (
        duplicate_id_rows.withColumn("rank", F.row_number().over(id_window))
        .where("rank = 1")
        .drop("rank")
    )
    representative_rows = unique_id_rows.union(deduped).join(
        representatives, "doc_id", "left_semi"
    )
    return unpack_row(
        representative_rows.select("row").union(
            rows.where("doc_id IS NULL").select("row")
        )
    )
