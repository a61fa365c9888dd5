"""A Merkle manifest: one root hash that commits to every document, with a short inclusion proof for each.

Each source has its own tree over its documents in id order, and a top-level tree combines the sources' subroots, so
adding or removing a source leaves the other source trees unchanged. A parent is the SHA-256 of its children's hex
digests. Nodes are stored as rows that reference their parent, and a recursive query walks from each leaf to the root.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volmill.llm.columns import id_or_max
from volmill.llm.lookups import salted_join
from volmill.llm.offsets import with_offset
from volmill.operators.dedup import union_by_name
from volmill.session import temporary_setting
from volmill.sources.scratch import ScratchSpace, materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
DIGEST_BYTES = 32
# Every path ends at the root. To avoid skew, each lane (a bucket of this many adjacent leaves) joins to its own copy
# of their ancestors.
LEAVES_PER_LANE = 64
TOP_TREE_ID = -1

# Each recursion step emits one row of a leaf's proof. Spark shuffles every step's rows twice, so accumulating the
# proof in a single row would reshuffle it repeatedly. Leaves in the same lane and source that pass through the same
# node have the same siblings, so only the first of those leaves emits them.
PROOF_PATH_SQL = f"""
WITH RECURSIVE climb(place, lane, step, is_first, parent, slot, folded, siblings) AS (
    SELECT place, lane, 0, true, parent, slot, unhex(presented), CAST('' AS BINARY) FROM {{starts}}
    UNION ALL
    SELECT /*+ MERGE(up) */ at.place, at.lane, at.step + 1,
           IF(up.node.tree = {TOP_TREE_ID}, at.is_first, at.place = up.first), up.parent, up.slot,
           unhex(sha2(lower(hex(overlay(up.children, at.folded, {DIGEST_BYTES} * at.slot + 1))), 256)),
           IF(at.is_first, overlay(up.children, X'', {DIGEST_BYTES} * at.slot + 1, {DIGEST_BYTES}), NULL)
    FROM climb AS at JOIN {{ancestors}} AS up ON up.lane = at.lane AND up.node = at.parent
)
SELECT place, lane, step, IF(parent IS NULL, lower(hex(folded)), NULL) AS folded_root, siblings FROM climb
"""


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""

    def encode_field(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree. Leaves and nodes store their ``parent`` and child index (``slot``); both are null for the root.

    ``leaves`` holds the ``doc_id``, ``leaf`` hash, global position (``place``) and source ``subroot`` of each leaf.
    ``nodes`` holds each node's ``hash``, concatenated ``children`` hashes, and ``first`` and ``last`` leaf positions.
    ``sources`` holds each source's ``n_leaves`` and ``subroot``, and the overall ``root``.
    """

    leaves: DataFrame
    nodes: DataFrame
    sources: DataFrame

    def root(self) -> str | None:
        """Return the root hash that commits to all documents, or None if the manifest is empty."""
        return next((row.root for row in self.sources.select("root").take(1)), None)

    def save(self, folder: str) -> None:
        """Write the manifest as Parquet to ``folder``, which must not already contain one."""
        for name, table in vars(self).items():
            table.write.parquet(f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved manifest from ``folder``."""
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in cls.__annotations__)
        )


def _parent_and_slot(fan_out: int) -> list[Column]:
    """Derive a node's ``parent`` and ``slot`` from its ``offset``. Both are null if its level has a ``width`` of 1."""
    parent = f"named_struct('tree', tree, 'level', level + 1, 'offset', offset div {fan_out})"
    slot = f"int(offset % {fan_out})"
    return [
        F.expr(f"IF(width > 1, {parent}, NULL) AS parent"),
        F.expr(f"IF(width > 1, {slot}, NULL) AS slot"),
    ]


def _build_levels(
    base_level: DataFrame, max_width: int, fan_out: int, scratch: ScratchSpace
) -> DataFrame:
    """Return all levels of each ``tree``, built bottom-up from a base level of at most ``max_width`` nodes."""
    levels = [
        base_level.withColumns(
            {"level": F.lit(0), "children": F.lit(None).cast("string")}
        )
    ]
    while max_width > 1:
        sibling_groups = (
            levels[-1]
            .where("width > 1")
            .groupBy("tree", F.expr(f"offset div {fan_out} AS run"))
        )
        parents = sibling_groups.agg(
            F.expr("listagg(hash) WITHIN GROUP (ORDER BY offset) AS children"),
            F.expr(f"(max(width) - 1) div {fan_out} + 1 AS width"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        hashed_parents = parents.withColumns(
            {"level": F.lit(len(levels)), "hash": F.sha2("children", 256)}
        )
        levels.append(scratch.table(hashed_parents.withColumnRenamed("run", "offset")))
        max_width = (max_width - 1) // fan_out + 1
    return union_by_name(levels)


def _plan_source_trees(doc_hashes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute each source's leaf count (``width``), first leaf position (``tree``) and ``rank``."""
    sizes = (
        doc_hashes.groupBy("origin")
        .agg(F.count("*").alias("width"))
        .withColumn("one", F.lit(1))
    )
    tree_offsets = with_offset(
        sizes, "one", ["origin"], "width", scratch
    ).withColumnRenamed("offset", "tree")
    return scratch.table(
        with_offset(tree_offsets, "one", ["origin"], "one", scratch).withColumnRenamed(
            "offset", "rank"
        )
    )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, fan_out: int = FAN_OUT
) -> Manifest:
    """Hash the ``fields`` of every row and build a Merkle tree with up to ``fan_out`` children per node.

    A null source is treated as a separate source and sorts first; the others follow in byte order. Every row becomes
    a leaf, including duplicates: rows with the same id are ordered by hash, and null ids sort last. Null and empty
    texts hash differently. Texts are hashed during the scan, which needs a few times their size in memory, and are
    never shuffled. Empty input gives empty tables and no root.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    leaf_cols = [
        "doc_id",
        source_key,
        id_or_max().alias("id"),
        leaf_hash(fields).alias("hash"),
    ]
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_hashes = scratch.table(
            docs.select(*leaf_cols, F.monotonically_increasing_id().alias("serial"))
        )
        trees = _plan_source_trees(doc_hashes, scratch)
        n_sources, max_width = trees.agg(F.count("*"), F.max("width")).first()
        ordered = with_offset(
            doc_hashes.withColumn("one", F.lit(1)),
            "origin",
            ["id", "hash", "serial"],
            "one",
            scratch,
        )
        leaf_level = salted_join(
            scratch.table(ordered), trees.drop("one"), ["origin"], "serial"
        ).selectExpr(
            "doc_id",
            "hash",
            "tree",
            "offset",
            "width",
            "tree + offset AS first",
            "tree + offset AS last",
        )
        source_nodes = _build_levels(
            scratch.table(leaf_level), max_width or 0, fan_out, scratch
        )

        source_roots = source_nodes.where("width = 1").join(
            trees.select("origin", "tree", "rank"), "tree"
        )
        subroots = scratch.table(
            source_roots.selectExpr(
                "origin.source", "hash", "first", "last", "rank AS offset"
            ).withColumns(
                {
                    "tree": F.lit(TOP_TREE_ID).cast("long"),
                    "width": F.lit(n_sources).cast("long"),
                }
            )
        )
        top_nodes = _build_levels(subroots, n_sources, fan_out, scratch)
        root = next((row.hash for row in top_nodes.where("width = 1").take(1)), None)
        top_nodes = top_nodes.select("*", *_parent_and_slot(fan_out))

        # A subroot has no parent in its source tree, so link it to its parent in the top-level tree.
        subroot_links = top_nodes.where("level = 0").selectExpr(
            "first AS tree", "hash AS subroot", "struct(parent, slot) AS up"
        )
        source_nodes = salted_join(
            source_nodes.select("*", *_parent_and_slot(fan_out)),
            subroot_links,
            ["tree"],
            "first",
        )
        source_nodes = scratch.table(
            source_nodes.withColumns(
                {name: F.coalesce(name, f"up.{name}") for name in ("parent", "slot")}
            )
        )
        leaves = source_nodes.where("level = 0").selectExpr(
            "doc_id", "hash leaf", "first place", "parent", "slot", "subroot"
        )
        nodes = (
            union_by_name([source_nodes, top_nodes])
            .where("level > 0")
            .selectExpr(
                "struct(tree, level, offset) AS node",
                "hash",
                "children",
                "parent",
                "slot",
                "first",
                "last",
            )
        )
        sources = subroots.selectExpr(
            "source", "last - first + 1 AS n_leaves", "hash AS subroot"
        )
        return Manifest(
            *map(
                materialize,
                (leaves, nodes, sources.withColumn("root", F.lit(root).cast("string"))),
            )
        )


def _with_presented_hash(leaves: DataFrame, doc_hashes: DataFrame) -> DataFrame:
    """Add the hash to verify (``presented``): the leaf's own if in ``doc_hashes``, else the minimum hash for its id."""
    distinct_hashes = doc_hashes.selectExpr("leaf", "leaf AS intact").distinct()
    fallback_hashes = doc_hashes.groupBy(id_or_max().alias("id")).agg(
        F.min("leaf").alias("stand_in")
    )
    joined = salted_join(leaves, distinct_hashes, ["leaf"], "place", "left").withColumn(
        "id", id_or_max()
    )
    presented_hash = F.coalesce("intact", "stand_in").alias("presented")
    return salted_join(joined, fallback_hashes, ["id"], "place", "left").select(
        *leaves.columns, presented_hash
    )


def _replicate_by_lane(nodes: DataFrame) -> DataFrame:
    """Replicate each node for every lane it spans. A two-stage explode distributes the top nodes across tasks."""
    spans = nodes.selectExpr(
        "*",
        f"first div {LEAVES_PER_LANE} AS low",
        f"last div {LEAVES_PER_LANE} AS high",
    )
    strided = spans.withColumn("stride", F.expr("ceil(sqrt(high - low + 1))"))
    lane_ranges = strided.withColumn(
        "low", F.expr("explode(sequence(low, high, stride))")
    ).repartition("node", "low")
    replicated = lane_ranges.withColumn(
        "lane", F.expr("explode(sequence(low, least(low + stride - 1, high)))")
    )
    first_in_lane = f"greatest(first, lane * {LEAVES_PER_LANE}) AS first"
    return replicated.selectExpr(
        "lane", "node", "unhex(children) AS children", "parent", "slot", first_in_lane
    )


def _assemble_proofs(steps: DataFrame, leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``proof`` and ``folded_root`` in a single aggregation, so assembled proofs are never shuffled."""
    combined = union_by_name(
        [steps, leaves.select("lane", "place", F.struct("*").alias("own"))]
    ).repartition("lane")
    filled_siblings = F.last("siblings", ignorenulls=True).over(
        Window.partitionBy("lane", "step").orderBy("place")
    )
    proofs = (
        combined.withColumn("siblings", filled_siblings)
        .groupBy("lane", "place")
        .agg(
            F.any_value("own", True).alias("own"),
            F.expr("listagg(siblings) WITHIN GROUP (ORDER BY step) AS proof"),
            F.max("folded_root").alias("folded_root"),
        )
    )
    return proofs.select("own.*", "proof", "folded_root")


def verify_documents(
    manifest: Manifest, docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Verify that ``docs`` contains an unmodified document for every leaf of the manifest.

    Returns each leaf's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``: the sibling digests as bytes, ordered
    bottom-up and left to right. ``folded_root`` is the root recomputed from the proof and the ``presented`` hash of
    the row in ``docs``, and ``verified`` is true if it equals the manifest root.

    Each leaf is checked against an identical row if one exists, and otherwise against the row with the same id and
    the smallest hash. If neither exists, ``folded_root`` is null and ``verified`` is false. Other rows in ``docs``
    are ignored; use ``unlisted_documents`` to find them.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch, temporary_setting(
        spark, "spark.sql.cteRecursionRowLimit", "-1"
    ):
        doc_hashes = scratch.table(
            docs.select("doc_id", leaf_hash(fields).alias("leaf"))
        )
        leaves = scratch.table(_with_presented_hash(manifest.leaves, doc_hashes))
        anchor_rows = leaves.withColumn("lane", F.expr(f"place div {LEAVES_PER_LANE}"))
        proofs = _assemble_proofs(
            spark.sql(
                PROOF_PATH_SQL,
                starts=anchor_rows,
                ancestors=scratch.table(_replicate_by_lane(manifest.nodes)),
            ),
            anchor_rows,
        )
        proofs_with_root = proofs.withColumn("root", F.lit(manifest.root()))
        output_cols = [
            "doc_id",
            "leaf",
            "subroot",
            "string(root) AS root",
            "proof",
            "presented",
            "folded_root",
        ]
        return materialize(
            proofs_with_root.selectExpr(
                *output_cols, "folded_root <=> root AS verified"
            )
        )


def unlisted_documents(
    manifest: Manifest, docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return the distinct ``doc_id`` and ``leaf`` of rows missing from the manifest, i.e. added or modified rows."""
    doc_hashes = docs.select("doc_id", leaf_hash(fields).alias("leaf")).distinct()
    return doc_hashes.join(
        manifest.leaves.select("leaf").distinct(), "leaf", "left_anti"
    ).select("doc_id", "leaf")
