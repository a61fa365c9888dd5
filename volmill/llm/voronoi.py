"""Voronoi partitioning and set similarity joins using the Jaccard distance metric (Jacox and Samet, "Metric Space
Similarity Joins", 2008). The same partitioning is used both across tasks and within a single task.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from volmill.llm.arrays import lengths_to_offsets, concat_ranges

PIVOTS_PER_SPLIT = 16
# Widen boundary windows by this much so that floating-point error cannot drop a pair exactly at the threshold.
TOLERANCE = 1e-9
# Keep splitting only if a split reduces the pairwise comparisons to at most this fraction.
MIN_SHRINKAGE = 0.75


class Sets(NamedTuple):
    """Sets with cardinalities ``sizes``. Only potentially shared ``elements`` are stored, at least one per set."""

    sizes: np.ndarray
    elements: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sizes: Sequence[int], hashes: Sequence[bytes]) -> "Sets":
        """Build sets from packed 64-bit hashes, mapping the distinct hashes to consecutive ids from 0."""
        elements = np.unique(
            np.frombuffer(b"".join(hashes), np.uint64), return_inverse=True
        )[1]
        return cls(
            np.array(sizes),
            elements,
            lengths_to_offsets([len(packed) // 8 for packed in hashes]),
        )

    def n_shared(self) -> np.ndarray:
        """Count the elements of each set that also occur in another set."""
        return np.add.reduceat(
            (np.bincount(self.elements) > 1)[self.elements],
            self.offsets[:-1],
            dtype=np.int64,
        )

    def overlaps(self, pivots: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of each (pivot, row) pair."""
        lengths = np.diff(self.offsets)[rows]
        elements = self.elements[concat_ranges(self.offsets[rows], lengths)]
        starts = lengths_to_offsets(lengths)[:-1]
        in_pivot = np.zeros(len(self.elements), bool)
        intersection_sizes = np.empty((len(pivots), len(rows)), np.int64)
        for i, pivot in enumerate(pivots):
            pivot_elements = self.elements[
                self.offsets[pivot] : self.offsets[pivot + 1]
            ]
            in_pivot[pivot_elements] = True
            intersection_sizes[i] = np.add.reduceat(
                in_pivot[elements], starts, dtype=np.int32
            )
            in_pivot[pivot_elements] = False
        return intersection_sizes

    def judge(
        self,
        pivots: np.ndarray,
        rows: np.ndarray,
        intersection_sizes: np.ndarray,
        threshold: Fraction,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute Jaccard distances and a match mask from intersection sizes. Matching uses exact integer arithmetic."""
        union_sizes = self.sizes[pivots, None] + self.sizes[rows] - intersection_sizes
        return (
            1 - intersection_sizes / union_sizes,
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator,
        )

    def compare(
        self, pivots: np.ndarray, rows: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard distance of each (pivot, row) pair and whether its similarity meets ``threshold``."""
        return self.judge(pivots, rows, self.overlaps(pivots, rows), threshold)


def _cell_radius(radius: float) -> float:
    """Return the maximum radius of a cell.

    Unrelated sets are roughly equidistant from all pivots, so without a limit they would fall in every boundary window.
    """
    return 2 * radius


def select_centres(pivot_distances: np.ndarray, radius: float) -> list[int]:
    """Select pivots as cell centres. Skip any within an earlier centre's cell radius, which would duplicate its cell."""
    centres = []
    for pivot, distances in enumerate(pivot_distances):
        if (distances[centres] > _cell_radius(radius)).all():
            centres.append(pivot)
    return centres


def regions(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a row mask for each Voronoi cell with its boundary window, plus a final mask for rows outside all cells.

    Consider two rows within ``radius`` of each other, one of them assigned to an earlier cell. By the triangle
    inequality, the other is at most two radii further from that cell's centre than from its nearest centre, and at
    most one radius beyond the cell radius. It is replicated to that cell, so every such pair shares a region.
    """
    min_distances = distances.min(axis=0)
    cells = np.arange(len(distances))[:, None]
    primary_cell = np.where(
        min_distances <= _cell_radius(radius), distances.argmin(axis=0), len(distances)
    )
    in_window = (
        distances
        <= np.minimum(min_distances + 2 * radius, _cell_radius(radius) + radius)
        + TOLERANCE
    )
    return np.vstack(
        [in_window & (cells <= primary_cell), primary_cell == len(distances)]
    )


def _merge_components(
    component_ids: np.ndarray, row: int, neighbours: np.ndarray
) -> None:
    if len(neighbours):
        ids_to_merge = np.append(component_ids[neighbours], component_ids[row])
        component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()


def _outside_largest_component(component_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        component_ids != np.bincount(component_ids, minlength=1).argmax()
    )


def _join_by_bounds(
    sets: Sets,
    rows: np.ndarray,
    n_inside: np.ndarray,
    n_outside: np.ndarray,
    component_ids: np.ndarray,
    threshold: Fraction,
) -> None:
    """Merge the components of matching rows, comparing only the pairs that pivot filtering does not prune.

    ``n_inside`` and ``n_outside`` count each row's shared elements inside and outside each pivot. The intersection
    size of two sets is at most their smaller ``n_inside`` plus their smaller ``n_outside``. This is the triangle
    inequality with known set sizes, and it also prunes pairs whose sizes differ too much.
    """
    is_pending = np.ones(len(rows), bool)
    for i in _outside_largest_component(component_ids[rows]):
        is_pending[i], probe = False, rows[[i]]
        upper_bounds = (
            np.minimum(n_inside, n_inside[:, [i]])
            + np.minimum(n_outside, n_outside[:, [i]])
        ).min(axis=0)
        may_match = sets.judge(probe, rows, upper_bounds, threshold)[1][0]
        candidates = rows[
            may_match & is_pending & (component_ids[rows] != component_ids[probe])
        ]
        if len(candidates):
            _merge_components(
                component_ids,
                rows[i],
                candidates[sets.compare(probe, candidates, threshold)[1][0]],
            )


def join_region(sets: Sets, threshold: Fraction) -> np.ndarray:
    """Label each set with the smallest index in its connected component of the similarity graph.

    Pivots are compared with every set in their region and then removed. The remaining sets are partitioned around
    the pivots, and each partition is processed the same way until it is connected or exhausted. If a split would save
    too few comparisons, the pivots are used to prune individual pairs instead. Pivots are never selected from a
    region's largest component, so a large group of duplicates takes linear time.
    """
    radius = float(1 - threshold)
    component_ids = np.arange(len(sets.sizes))
    n_shared = sets.n_shared()
    stack = [
        np.flatnonzero(
            n_shared * threshold.denominator >= sets.sizes * threshold.numerator
        )
    ]
    while stack:
        rows = stack.pop()
        pivot_idx = _outside_largest_component(component_ids[rows])[:PIVOTS_PER_SPLIT]
        if not len(pivot_idx):
            continue
        intersection_sizes = sets.overlaps(rows[pivot_idx], rows)
        distances, is_match = sets.judge(
            rows[pivot_idx], rows, intersection_sizes, threshold
        )
        for pivot, match_mask in zip(rows[pivot_idx], is_match):
            _merge_components(component_ids, pivot, rows[match_mask])
        remaining = np.delete(rows, pivot_idx)
        centre_distances = np.delete(
            distances[select_centres(distances[:, pivot_idx], radius)],
            pivot_idx,
            axis=1,
        )
        partitions = [
            remaining[is_member]
            for is_member in regions(centre_distances, radius)
            if is_member.sum() > 1
        ]
        if (
            sum(len(partition) ** 2 for partition in partitions)
            <= MIN_SHRINKAGE * len(remaining) ** 2
        ):
            stack += partitions
        else:
            n_inside = np.delete(intersection_sizes, pivot_idx, axis=1)
            _join_by_bounds(
                sets,
                remaining,
                n_inside,
                n_shared[remaining] - n_inside,
                component_ids,
                threshold,
            )
    return component_ids
