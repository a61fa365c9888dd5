"""Volatility regimes: k-means over each underlying-day's volatility level and term slope."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from volmill.operators.term_structure import constant_maturity_wide
from volmill.schemas import DAY_KEY, DOUBLE, INT, columns
from volmill.sources.values import create_local_dataframe

log = logging.getLogger(__name__)

FEATURES = ("level", "term_slope")
# K-means has converged when at most this fraction of rows is reassigned to another cluster.
CONVERGENCE_SHARE = 0.01
MAX_PASSES = 200

Point = tuple[float, float]


def _nearest_centre(centres: Sequence[Point], stddevs: Point) -> Column:
    """Return the 1-based index of the nearest centroid by standardized distance, ignoring zero-variance features."""
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    distances = ", ".join(
        " + ".join(
            f"pow(({name} - {value!r}D) * {scale!r}D, 2)"
            for name, value, scale in zip(FEATURES, centre, scales, strict=True)
        )
        for centre in centres
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances}))))"
    )


@dataclass(frozen=True)
class RegimeModel:
    """Fitted k-means model: the feature standard deviations and each regime's centroid in unscaled units."""

    deviations: Point
    centres: Sequence[Point]

    def assign(self, features: DataFrame) -> DataFrame:
        """Add a ``regime`` column identifying the nearest centroid."""
        regime = (
            _nearest_centre(self.centres, self.deviations)
            if self.centres
            else F.lit(None).cast("int")
        )
        return features.withColumn("regime", regime)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame for storage, with one row per regime."""
        schema = columns(
            regime=INT,
            level=DOUBLE,
            term_slope=DOUBLE,
            level_scale=DOUBLE,
            term_slope_scale=DOUBLE,
        )
        rows = [
            (regime, *centre, *self.deviations)
            for regime, centre in enumerate(self.centres, 1)
        ]
        return create_local_dataframe(spark, rows, schema)


def regime_features(atm: DataFrame) -> DataFrame:
    """Compute log 30-day volatility and the 30-to-90-day log term slope per underlying and day."""
    return constant_maturity_wide(atm, (30, 90)).selectExpr(
        *DAY_KEY, "ln(iv_30) AS level", "ln(iv_90) - ln(iv_30) AS term_slope"
    )


def _cluster_stats(
    features: DataFrame, cluster: Column, prev_cluster: Column
) -> list[Row]:
    """Collect each non-empty cluster's ``mean`` and count of reassigned rows (``moved``), sorted by mean."""
    mean = F.struct(*map(F.avg, FEATURES)).alias("mean")
    stats = features.groupBy(cluster.alias("number")).agg(
        mean, F.count_if(cluster != prev_cluster).alias("moved")
    )
    return sorted(stats.collect(), key=lambda row: row.mean)


def _reseed_centres(features: DataFrame, cluster: Column, n_empty: int) -> list[Point]:
    """Pick up to ``n_empty`` seeds for empty clusters, using the maximum point of each cluster whose points differ."""
    if not n_empty:
        return []
    point = F.struct(*FEATURES)
    extremes = features.groupBy(cluster).agg(
        F.min(point).alias("lowest"), F.max(point).alias("highest")
    )
    return sorted(
        tuple(row.highest) for row in extremes.where("lowest <> highest").collect()
    )[:n_empty]


def fit_regimes(features: DataFrame, n_regimes: int = 4) -> RegimeModel:
    """Fit k-means with Lloyd's algorithm. Every iteration aggregates ``features``, so it should be cheap to rescan.

    Clusters are initialized from quantile bins of ``level``. Unlike random initialization, this guarantees a
    deterministic result that is no worse than those bins. Regimes are numbered by ascending mean level.
    """
    quantiles = [i / n_regimes for i in range(1, n_regimes + 1)]
    n_rows, bin_edges, stddevs = features.agg(
        F.count("*"),
        F.percentile_approx("level", quantiles),
        F.array(*map(F.stddev_pop, FEATURES)),
    ).first()
    model = RegimeModel(tuple(stddevs), [])
    if not n_rows:
        return model

    cluster = sum(
        ((F.col("level") > edge).cast("int") for edge in bin_edges[:-1]), F.lit(1)
    )
    clusters = _cluster_stats(features, cluster, F.lit(0))
    for _ in range(MAX_PASSES):
        new_seeds = _reseed_centres(features, cluster, n_regimes - len(clusters))
        centres = [tuple(row.mean) for row in clusters] + new_seeds
        prev_cluster = F.array_position(
            F.lit([row.number for row in clusters]), cluster
        )
        cluster = _nearest_centre(centres, model.deviations)
        clusters = _cluster_stats(features, cluster, prev_cluster)
        # The reassignment count measures convergence of the previous iteration's model, so return that model.
        if (
            model.centres
            and not new_seeds
            and sum(row.moved for row in clusters) <= CONVERGENCE_SHARE * n_rows
        ):
            break
        model = RegimeModel(
            model.deviations, [centres[row.number - 1] for row in clusters]
        )
    else:
        log.warning("The regimes had not settled after %d passes", MAX_PASSES)
    return model
