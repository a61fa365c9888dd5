"""Approximate nearest-neighbour search for each symbol's most correlated peers, avoiding an all-pairs comparison.

Each symbol's returns are compressed into a fixed-length count sketch, and the search runs on the sketches only. They
are clustered and partitioned into blocks of bounded size. Each symbol probes the blocks of the most similar clusters
and keeps its top candidates. Recall is estimated from the exact correlations of a sample of symbols with all others.
Until the recall target is met, more blocks are probed; once blocks run out, the candidate limit grows, eventually to
all symbols. Exact correlations are computed month by month, so no task or row ever holds a symbol's full history.
"""

import logging
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volmill.functions.numeric import clamp, square
from volmill.functions.time import DAY_MS
from volmill.models.batches import flatten
from volmill.sources.scratch import ScratchSpace, materialize

log = logging.getLogger(__name__)

BLOCK_SIZE = 256
INITIAL_PROBES = 8
VISITORS_PER_TASK = 2048
# A sketch's cosine error is about 1 / sqrt(SKETCH_LENGTH). These limits cap the centroid matrix at 64 MB.
SKETCH_LENGTH, MAX_CLUSTERS = 2048, 4096
CANDIDATES_PER_PEER = 8
# Recall check: AUDIT_SHARE of the sample's peers must correlate at most AUDIT_SLACK below the true k-th best peer.
AUDIT_SAMPLE = 256
AUDIT_SHARE = 0.97
AUDIT_SLACK = 0.015
MATCH_SCHEMA = "symbol string, peer string, correlation double"


def _sketch_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array(sketches)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, SKETCH_LENGTH)
    )


def _monthly_return_vectors(returns: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Collect time-sorted non-zero ``returns`` per symbol and month, with the ``norm`` of the symbol's full history."""
    slot = (
        F.dayofmonth("trade_date").cast("bigint") * DAY_MS + F.col("bucket_ms")
    ).alias("slot")
    months = scratch.table(
        returns.where("r <> 0")
        .groupBy("symbol", F.unix_date(F.trunc("trade_date", "month")).alias("month"))
        .agg(
            F.sort_array(F.collect_list(F.struct(slot, "r"))).alias("returns"),
            F.sum(square("r")).alias("squares"),
        )
    )
    norms = months.groupBy("symbol").agg(F.sqrt(F.sum("squares")).alias("norm"))
    return scratch.table(months.join(norms, "symbol").drop("squares"))


def _sketches(months: DataFrame) -> DataFrame:
    """Build a count sketch of each symbol's normalized returns, preserving cosine similarity in expectation."""

    @F.arrow_udf("array<float>")
    def to_dense(cells: pa.Array) -> pa.Array:
        row, entries = flatten(cells)
        dense = np.zeros((len(cells), SKETCH_LENGTH), np.float32)
        dense[row, entries["place"]] = entries["value"]
        return pa.array(list(dense), pa.list_(pa.float32()))

    slot_hash = F.xxhash64("month", "slot")
    return (
        months.select("symbol", "month", "norm", F.inline("returns"))
        .groupBy("symbol", F.pmod(slot_hash, SKETCH_LENGTH).alias("place"))
        .agg(F.sum(F.signum(slot_hash) * F.col("r") / F.col("norm")).alias("value"))
        .groupBy("symbol")
        .agg(F.collect_list(F.struct("place", "value")).alias("cells"))
        .select("symbol", to_dense("cells").alias("sketch"))
    )


def _best_matches(queries: pa.Table, members: pa.Table, count: int) -> pa.Table:
    """Return each query's top ``count + 1`` block members by sketch similarity, minus any self-match."""
    cosines = _sketch_matrix(queries["sketch"]) @ _sketch_matrix(members["sketch"]).T
    top_idx = np.argsort(-cosines, axis=1)[:, : count + 1]
    query_idx = np.repeat(np.arange(len(queries)), top_idx.shape[1])
    member_idx = top_idx.ravel()
    symbols = queries["symbol"].take(query_idx)
    peers = members["symbol"].take(member_idx)
    matches = pa.table(
        {
            "symbol": symbols,
            "peer": peers,
            "correlation": cosines[query_idx, member_idx].astype(float),
        }
    )
    return matches.filter(symbols.to_numpy() != peers.to_numpy())


def _top_matches(matches: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    )
    ranked = matches.select("symbol", rank.alias("peer_rank"), "peer", "correlation")
    return ranked.where(F.col("peer_rank") <= count)


class _Index(NamedTuple):
    """Inverted-file (IVF) index: sketches labelled by ``cluster``, plus each cluster's centroid and block count."""

    sketches: DataFrame
    centres: np.ndarray
    n_blocks: np.ndarray


def _build_index(sketches: DataFrame, n_symbols: int, block_size: int) -> _Index:
    n_clusters = min(math.ceil(n_symbols / block_size) + 1, MAX_CLUSTERS)
    vectors = sketches.withColumn("features", array_to_vector("sketch"))
    model = KMeans(
        k=n_clusters, maxIter=8, seed=1, initMode="random", predictionCol="cluster"
    ).fit(vectors)
    n_blocks = np.array(
        [math.ceil(size / block_size) for size in model.summary.clusterSizes]
    )
    centres = np.array(model.clusterCenters())
    return _Index(
        model.transform(vectors).drop("features"), centres, n_blocks[: len(centres)]
    )


def _probe_order(centres: np.ndarray, n_blocks: np.ndarray, n_visits: int) -> Column:
    """Return the blocks a symbol probes: its own, the rest of its cluster, then others by centroid similarity."""
    first_block = np.cumsum(n_blocks) - n_blocks

    @F.arrow_udf("array<bigint>")
    def plan_probes(sketch: pa.Array, cluster: pa.Array, salt: pa.Array) -> pa.Array:
        scores = _sketch_matrix(sketch) @ centres.T
        scores[:, n_blocks == 0] = -np.inf
        scores[np.arange(len(scores)), cluster.to_numpy()] = np.inf
        probe_lists = []
        for cluster_order, offset in zip(
            np.argsort(-scores, axis=1)[:, :n_visits], salt.to_numpy(), strict=True
        ):
            cluster_ends = np.cumsum(n_blocks[cluster_order])
            probe_idx = np.arange(min(n_visits, cluster_ends[-1]))
            target_cluster = cluster_order[
                np.searchsorted(cluster_ends, probe_idx, side="right")
            ]
            probe_lists.append(
                first_block[target_cluster]
                + (probe_idx + offset) % n_blocks[target_cluster]
            )
        return pa.array(probe_lists, pa.list_(pa.int64()))

    return plan_probes("sketch", "cluster", F.hash("symbol"))


def _probe_blocks(
    index: _Index, probes: range, count: int, scratch: ScratchSpace
) -> DataFrame:
    """Find matches at positions ``probes`` of each symbol's probe order, replicating hot blocks to limit task skew."""
    plans = scratch.table(
        index.sketches.withColumn(
            "blocks", _probe_order(index.centres, index.n_blocks, probes.stop)
        )
    )
    queries = plans.select(
        "symbol", "sketch", F.posexplode("blocks").alias("stop", "block")
    )
    queries = queries.where(f"stop = 0 OR stop >= {probes.start}")
    replicas = scratch.table(
        queries.groupBy("block").agg(
            F.ceil(F.count("*") / VISITORS_PER_TASK).alias("n_copies")
        )
    )
    # A symbol is a member of every replica of its own block, but queries only one replica of each block it probes.
    salted = (
        queries.join(replicas, "block")
        .selectExpr(
            "*",
            "stop = 0 AS is_member",
            "pmod(xxhash64(symbol), n_copies) AS visited_copy",
        )
        .selectExpr(
            "*",
            "explode(IF(is_member, sequence(0, n_copies - 1), array(visited_copy))) AS copy",
        )
        .withColumn(
            "is_visitor", F.expr(f"copy = visited_copy AND stop >= {probes.start}")
        )
        .select("block", "copy", "symbol", "sketch", "is_member", "is_visitor")
    )

    def search_block(group: pa.Table) -> pa.Table:
        return _best_matches(
            group.filter(group["is_visitor"]), group.filter(group["is_member"]), count
        )

    return salted.groupBy("block", "copy").applyInArrow(search_block, MATCH_SCHEMA)


def _sample_correlations(
    months: DataFrame, sample: list[str], n_symbols: int
) -> DataFrame:
    """Compute each sampled symbol's exact correlation with all others, one month and block of symbols at a time."""
    n_blocks = math.ceil(n_symbols / VISITORS_PER_TASK)
    symbols = pa.array(sample)

    def compute_partial_cosines(peers: pa.Table, sampled: pa.Table) -> pa.Table:
        partials = np.zeros((len(symbols), len(peers)))
        if len(peers) and len(sampled):
            batch = (
                pa.concat_tables([sampled.cast(peers.schema), peers])
                .combine_chunks()
                .to_batches()[0]
            )
            row, entries = flatten(batch["returns"])
            slots, column = np.unique(entries["slot"], return_inverse=True)
            vectors = np.zeros((len(batch), len(slots)))
            vectors[row, column] = entries["r"] / batch["norm"].to_numpy()[row]
            sample_idx = pc.index_in(sampled["symbol"], symbols).to_numpy()
            partials[sample_idx] = vectors[: len(sampled)] @ vectors[len(sampled) :].T
        symbol, peer = np.indices(partials.shape).reshape(2, -1)
        return pa.table(
            {
                "symbol": symbols.take(symbol),
                "peer": peers["symbol"].take(peer),
                "share": partials.ravel(),
            }
        )

    blocks = months.withColumn("block", F.pmod(F.hash("symbol"), n_blocks))
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    replicated_sample = months.where(F.col("symbol").isin(sample)).withColumn(
        "block", block_ids
    )
    return (
        blocks.groupBy("month", "block")
        .cogroup(replicated_sample.toDF(*blocks.columns).groupBy("month", "block"))
        .applyInArrow(
            compute_partial_cosines, "symbol string, peer string, share double"
        )
        .where("symbol <> peer")
        .groupBy("symbol", "peer")
        .agg(F.sum("share").alias("correlation"))
    )


def _ground_truth_pairs(
    months: DataFrame,
    sketches: DataFrame,
    n_symbols: int,
    n_peers: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the exact top peers for a sample of symbols, plus any within ``AUDIT_SLACK`` of the cutoff."""
    sample = (
        sketches.select("symbol")
        .orderBy(F.xxhash64("symbol", F.lit("audit")))
        .limit(AUDIT_SAMPLE)
        .collect()
    )
    exact = scratch.table(
        _sample_correlations(months, [symbol for (symbol,) in sample], n_symbols)
    )
    cutoffs = (
        _top_matches(exact, n_peers)
        .groupBy("symbol")
        .agg(F.min("correlation").alias("true_last"))
    )
    pairs = exact.join(F.broadcast(cutoffs), "symbol").where(
        F.col("correlation") >= F.col("true_last") - AUDIT_SLACK
    )
    return scratch.table(pairs.select("symbol", "peer"))


def _find_candidates(
    months: DataFrame,
    n_peers: int,
    block_size: int,
    n_visits: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find ``CANDIDATES_PER_PEER * n_peers`` candidates per symbol, or more if needed to meet the recall target."""
    sketches = scratch.table(_sketches(months))
    candidates = _top_matches(
        sketches.selectExpr("symbol", "symbol AS peer", "0D AS correlation").limit(0), 0
    )
    n_symbols = sketches.count()
    count = CANDIDATES_PER_PEER * n_peers
    if not (top_k := min(n_peers, max(n_symbols - 1, 0))):
        return candidates
    index = _build_index(sketches, n_symbols, block_size)
    ground_truth = _ground_truth_pairs(months, sketches, n_symbols, n_peers, scratch)
    probes = range(n_visits)
    n_blocks = index.n_blocks.sum()
    while True:
        matches = candidates.drop("peer_rank").union(
            _probe_blocks(index, probes, count, scratch)
        )
        candidates = scratch.table(
            _top_matches(matches.dropDuplicates(["symbol", "peer"]), count)
        )
        hits = _top_matches(
            candidates.join(ground_truth, ["symbol", "peer"], "left_semi"), n_peers
        )
        recall = hits.count() / (min(AUDIT_SAMPLE, n_symbols) * top_k)
        log.info(
            "After up to %d of %d blocks, %.1f%% of audited peers hold",
            probes.stop,
            n_blocks,
            100 * recall,
        )
        if (
            recall >= AUDIT_SHARE
            and candidates.where(F.col("peer_rank") <= n_peers).count()
            == n_symbols * top_k
        ):
            return candidates
        if probes.stop < n_blocks:
            probes = range(probes.stop, 2 * probes.stop)
        elif count < n_symbols - 1:
            probes, count = range(probes.stop), 4 * count
        else:
            return candidates


def _correlations(candidates: DataFrame, months: DataFrame) -> DataFrame:
    """Compute the exact cosine similarity of each candidate pair by summing over their common months."""

    @F.arrow_udf("double")
    def sparse_dot(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
        (left_row, left), (right_row, right) = flatten(lhs), flatten(rhs)
        _, i, j = np.intersect1d(
            left_row << 32 | left["slot"], right_row << 32 | right["slot"], True, True
        )
        return pa.array(
            np.bincount(left_row[i], left["r"][i] * right["r"][j], len(lhs)),
            pa.float64(),
        )

    pair_key = ["symbol", "peer"]
    peer_months = months.selectExpr(
        "symbol AS peer", "month", "returns AS peer_returns", "norm AS peer_norm"
    )
    joined = candidates.join(months, "symbol").join(peer_months, ["peer", "month"])
    terms = joined.select(
        *pair_key,
        (sparse_dot("returns", "peer_returns") / F.expr("norm * peer_norm")).alias(
            "share"
        ),
    )
    by_pair = terms.union(candidates.select(*pair_key, F.lit(0.0))).groupBy(pair_key)
    return by_pair.agg(clamp(F.sum("share"), -1.0, 1.0).alias("correlation"))


def correlated_peers(
    returns: DataFrame,
    n_peers: int = 5,
    block_size: int = BLOCK_SIZE,
    n_visits: int = INITIAL_PROBES,
) -> DataFrame:
    """Return the top ``n_peers`` peers by cosine similarity of returns for each symbol with a non-zero return.

    ``returns`` holds bucket returns at a single interval. Correlations are exact, but peer selection is approximate.
    """
    if min(block_size, n_visits) < 1:
        raise ValueError("block_size and n_visits must be at least 1")
    with ScratchSpace(returns.sparkSession) as scratch:
        months = _monthly_return_vectors(returns, scratch)
        candidates = _find_candidates(months, n_peers, block_size, n_visits, scratch)
        return materialize(_top_matches(_correlations(candidates, months), n_peers))
