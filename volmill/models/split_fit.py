"""Distributed fitting of one model per group on all of its points, regardless of group size.

Each group is hash-partitioned into parts of bounded size, and each part is fitted in memory. The average of those fits
initializes an iterative refinement, where each pass aggregates over all points and applies one update. A group is
excluded from later passes once its update is negligible, which for a single-part group is normally the first pass.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.operators.dedup import union_by_name
from volmill.sources.scratch import ScratchSpace, materialize

log = logging.getLogger(__name__)

PART_SIZE = 50_000
MAX_PASSES = 100


def split_into_parts(
    points: DataFrame, keys: Sequence[str], part_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Hash-partition each group into sorted ``points`` arrays of up to about ``part_size`` items, one row per part."""
    value_cols = [name for name in points.columns if name not in keys]
    part_counts = scratch.table(
        points.groupBy(*keys).agg(F.ceil(F.count("*") / part_size).alias("n_parts"))
    )
    parts = points.join(part_counts, list(keys)).groupBy(
        *keys, F.pmod(F.xxhash64(*value_cols), "n_parts").alias("part")
    )
    return parts.agg(
        F.sort_array(F.collect_list(F.struct(*value_cols))).alias("points")
    )


def refine_until_converged(
    fits: DataFrame,
    keys: Sequence[str],
    evaluate: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Iterate until all fits have converged, and return each fit's final evaluation.

    ``evaluate`` must return a ``converged`` flag and a ``next`` struct of updated parameters for each input fit.
    Fits that have not converged after ``MAX_PASSES`` are returned with the flag set to false, and a warning is logged.
    """
    converged_dfs = []
    for _ in range(MAX_PASSES):
        evaluated = scratch.table(evaluate(fits))
        converged_dfs.append(evaluated.where("converged"))
        unconverged = evaluated.where("NOT converged")
        if unconverged.isEmpty():
            break
        fits = unconverged.select(*keys, "next.*")
    else:
        log.warning(
            "%d fitted rows had not converged after %d passes",
            unconverged.count(),
            MAX_PASSES,
        )
    return materialize(union_by_name([*converged_dfs, unconverged]).drop("next"))
