"""Build overlapping clusters (cells) of bounded size by hierarchically splitting oversized ones.

Each task processes only a sample or a slice of a cell, and centroids are never collected in one place, so there is
no limit on the size or number of groups. Membership rows store only ids, and vectors are joined only to the rows
being reassigned.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volmill.llm.arrays import to_unit_vectors
from volmill.llm.vector_graph import ROW_BATCH_SIZE, centroids
from volmill.sources.scratch import ScratchSpace

CELL_KEY = ["group", "cell"]
MEMBER_KEY = [*CELL_KEY, "vec_id"]
# Approximate number of members sampled per cell to fit centroids. All members are then assigned to those centroids.
SAMPLE_SIZE = 4096
MAX_CHILDREN = 64
# A child cell with more than this fraction of its parent's members is dense: clustering cannot split it further.
DENSE_SHARE = 0.9
# A cell that well-separated centroids cannot split is left intact only if at least this fraction of its pairs are linked.
LINKED_SHARE = 0.1

CENTROID_SCHEMA = "parent_group string, parent long, n_slices long, child long, centroid array<double>, is_dense boolean"
ASSIGNMENT_SCHEMA = "group string, cell long, vec_id long, child long, closeness double, is_dense boolean"


class CosineThresholds(NamedTuple):
    """Minimum cosine similarities for linking two vectors and for treating two centroids as duplicates."""

    link: float
    centroids: float


def _fit_centroids(
    vectors: np.ndarray, n_clusters: int, overlap: int, thresholds: CosineThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return centroids and the fraction of vectors assigned to each.

    If the vectors are all similar but rarely linked, refit without a minimum separation between centroids.
    """
    is_linked = vectors[:ROW_BATCH_SIZE] @ vectors.T >= thresholds.link
    for max_cosine in (thresholds.centroids, np.inf):
        centres = centroids(vectors, n_clusters, max_cosine)
        nearest = np.argsort(-vectors @ centres.T)[:, :overlap]
        shares = np.bincount(nearest.ravel(), minlength=len(centres)) / len(vectors)
        if shares.max() <= DENSE_SHARE or is_linked.mean() >= LINKED_SHARE:
            break
    return centres, shares


def _assign_child_cells(
    oversized: DataFrame, size: int, overlap: int, thresholds: CosineThresholds
) -> DataFrame:
    """Reassign each member of an oversized cell to its ``overlap`` nearest child cells."""

    def fit_children(sample: pa.Table) -> pa.Table:
        vectors = to_unit_vectors(sample.sort_by("draw")["vector"])
        n_members = sample["count"][0].as_py()
        n_children = min(
            overlap * max(4, math.ceil(2 * n_members / size)), MAX_CHILDREN
        )
        centres, shares = _fit_centroids(vectors, n_children, overlap, thresholds)
        parent_cols = {
            "parent_group": sample["group"][0],
            "parent": sample["cell"][0],
            "n_slices": math.ceil(n_members / size),
        }
        child_cols = {
            "child": np.arange(len(centres)),
            "centroid": list(centres),
            "is_dense": shares > DENSE_SHARE,
        }
        return pa.table(
            {
                name: pa.repeat(value, len(centres))
                for name, value in parent_cols.items()
            }
            | child_cols
        )

    def assign_members(members: pa.Table, children: pa.Table) -> pa.Table:
        children = children.sort_by("child")
        centres = to_unit_vectors(children["centroid"])
        cosines = (
            to_unit_vectors(members["vector"]) if members.num_rows else centres[:0]
        ) @ centres.T
        nearest = np.argsort(-cosines, kind="stable")[:, :overlap]
        member_idx = np.repeat(np.arange(len(nearest)), nearest.shape[1])
        child_idx = nearest.ravel()
        return (
            members.select(MEMBER_KEY)
            .take(member_idx)
            .append_column("child", pa.array(child_idx))
            .append_column("closeness", pa.array(cosines[member_idx, child_idx]))
            .append_column("is_dense", children["is_dense"].take(child_idx))
        )

    hashed = oversized.select(
        *MEMBER_KEY, "vector", "count", F.xxhash64("cell", "vec_id").alias("draw")
    )
    child_centroids = (
        hashed.where(F.pmod("draw", "count") < SAMPLE_SIZE)
        .groupBy(CELL_KEY)
        .applyInArrow(fit_children, CENTROID_SCHEMA)
    )
    centroids_per_slice = child_centroids.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    )
    return (
        hashed.withColumn("slice", F.pmod("draw", F.ceil(F.col("count") / size)))
        .groupBy(*CELL_KEY, "slice")
        .cogroup(centroids_per_slice.groupBy("parent_group", "parent", "slice"))
        .applyInArrow(assign_members, ASSIGNMENT_SCHEMA)
        .withColumn("cell", F.xxhash64("cell", "child"))
        .drop("child")
    )


def overlapping_cells(
    points: DataFrame,
    size: int,
    overlap: int,
    thresholds: CosineThresholds,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign each point to at most ``overlap`` cells.

    Returns one row per point and cell, with the cell's member ``count`` and all of the point's ``cells``.
    Each cell belongs to one ``group``. A cell exceeds ``size`` members only if centroids cannot split it and many of
    its members are linked, since splitting it would separate neighbours.
    """
    members = points.selectExpr(
        "group", "0L AS cell", "vec_id", "1D AS closeness", "false AS is_dense"
    )
    point_window = Window.partitionBy("vec_id")
    needs_split = (F.col("count") > size) & ~F.col("is_dense")
    while True:
        cell_counts = scratch.table(members.groupBy(*CELL_KEY, "is_dense").count())
        with_counts = members.join(cell_counts.drop("is_dense"), CELL_KEY)
        if cell_counts.where(needs_split).isEmpty():
            return with_counts.select(
                *MEMBER_KEY,
                "count",
                F.collect_list("cell").over(point_window).alias("cells")
            )
        oversized = with_counts.where(needs_split).join(
            points.select("vec_id", "vector"), "vec_id"
        )
        reassigned = _assign_child_cells(oversized, size, overlap, thresholds)
        ranked = reassigned.unionByName(
            with_counts.where(~needs_split).drop("count")
        ).withColumn(
            "rank",
            F.row_number().over(point_window.orderBy(F.desc("closeness"), "cell")),
        )
        members = scratch.table(ranked.where(F.col("rank") <= overlap).drop("rank"))
