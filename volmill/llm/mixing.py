"""Temperature sampling: flatten the sources' token distribution to meet a target, then sample with those weights.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``. An exponent of 1 gives the natural
distribution and 0 a uniform one. Lowering it raises the mixture's entropy and upsamples small sources, so bisection
finds the point where either the entropy target or the epoch limit is reached, whichever comes first.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volmill.llm.columns import id_or_max, text_or_empty, unpack_row, wrapped
from volmill.llm.offsets import with_offset
from volmill.sources.scratch import ScratchSpace, materialize

# A single Spark job evaluates every midpoint that this many bisection steps could visit.
HALVINGS_PER_JOB = 7
BISECTION_JOBS = 3


@dataclass(frozen=True)
class MixTarget:
    """Targets and limits for a data mixture.

    ``entropy`` is the target entropy relative to uniform weights. ``evening`` is the minimum fraction of the gap
    between the natural and uniform entropy to close. ``max_epochs`` caps the passes over any source and takes
    precedence over both. ``budget`` is the number of tokens to sample: it defaults to ``passes`` times the corpus
    size and is capped by ``max_epochs``.
    """

    entropy: float = 0.95
    max_epochs: float = 2.0
    budget: int | None = None
    evening: float = 0.0
    passes: float = 1.0

    def __post_init__(self):
        if (
            not 0 <= self.entropy <= 1
            or not 0 < self.max_epochs < math.inf
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "entropy must lie in [0, 1], max_epochs be positive and finite, the budget not negative"
            )
        if not 0 <= self.evening <= 1 or not self.passes > 0:
            raise ValueError("evening must lie in [0, 1], and passes be positive")


def word_count() -> Column:
    """Count whitespace-separated words, the default token count for a document."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+"))


def _tokens_per_document(docs: DataFrame, tokens: Column | None) -> DataFrame:
    """Sum tokens by source and id. The source is wrapped in a struct to make it a null-safe join key."""
    token_count = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    row_tokens = docs.select(
        F.struct("source").alias("origin"),
        id_or_max().alias("id"),
        token_count.alias("tokens"),
    )
    return (
        row_tokens.groupBy("origin", "id")
        .agg(F.sum("tokens").alias("tokens"))
        .where("tokens > 0")
    )


def _tokens_per_source(doc_tokens: DataFrame) -> DataFrame:
    return doc_tokens.groupBy("origin").agg(F.sum("tokens").alias("source_tokens"))


def _evaluate_exponents(
    shares: DataFrame, exponents: list[float]
) -> dict[float, tuple[float, float]]:
    """Map each exponent to its normalizing constant, ``sum(share ** exponent)``, and the entropy of its weights."""
    sums = (
        shares.select("share", F.explode(F.lit(exponents)).alias("exponent"))
        .withColumn("powered", F.pow("share", "exponent"))
        .groupBy("exponent")
        .agg(F.sum("powered"), F.sum(F.col("powered") * F.log("powered")))
    )
    return {
        exponent: (norm, math.log(norm) - weighted / norm)
        for exponent, norm, weighted in sums.collect()
    }


def _bisect_exponent(
    shares: DataFrame, min_entropy: float, min_share: float, max_upsampling: float
) -> tuple[float, float]:
    """Find the exponent and its normalizing constant by bisection.

    The source with ``min_share`` is upsampled the most, by a factor of at most ``max_upsampling``.
    """

    def meets_entropy_target(exponent: float) -> bool:
        return mixtures[exponent][1] >= min_entropy - 1e-12

    def exceeds_epoch_limit(exponent: float) -> bool:
        return min_share ** (exponent - 1) / mixtures[exponent][0] > max_upsampling

    low, high = 0.0, 1.0
    for _ in range(BISECTION_JOBS):
        step = (high - low) / 2**HALVINGS_PER_JOB
        mixtures = _evaluate_exponents(
            shares, [low + step * i for i in range(2**HALVINGS_PER_JOB + 1)]
        )
        if meets_entropy_target(high):
            return high, mixtures[high][0]
        for _ in range(HALVINGS_PER_JOB):
            mid = (low + high) / 2
            low, high = (
                (mid, high)
                if meets_entropy_target(mid) or exceeds_epoch_limit(mid)
                else (low, mid)
            )
    exponent = high if exceeds_epoch_limit(low) else low
    return exponent, mixtures[exponent][0]


def _compute_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    n_sources, total, min_tokens = sources.agg(
        F.count("*"), F.sum("source_tokens"), F.min("source_tokens")
    ).first()
    total = total or 1
    budget = min(
        target.passes * total if target.budget is None else target.budget,
        target.max_epochs * total,
    )
    shares = sources.withColumn("share", F.col("source_tokens") / total)
    exponent, norm = 1.0, 1.0
    if n_sources > 1 and budget:
        min_entropy = target.entropy * math.log(n_sources)
        if target.evening:
            _, natural_entropy = _evaluate_exponents(shares, [1.0])[1.0]
            min_entropy = max(
                min_entropy,
                natural_entropy
                + target.evening * (math.log(n_sources) - natural_entropy),
            )
        exponent, norm = _bisect_exponent(
            shares, min_entropy, min_tokens / total, target.max_epochs * total / budget
        )
    quota = F.least(
        F.round(F.col("weight") * budget),
        F.floor(F.col("source_tokens") * float(target.max_epochs)),
    )
    return (
        shares.withColumns(
            {"exponent": F.lit(exponent), "weight": F.pow("share", exponent) / norm}
        )
        .withColumn("quota", quota.cast("long"))
        .withColumn("epochs", F.col("quota") / F.col("source_tokens"))
    )


def source_weights(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return the sampling plan: the token count, share, exponent, weight, token quota and epochs of each ``source``."""
    weights = _compute_weights(
        materialize(_tokens_per_source(_tokens_per_document(docs, tokens))), target
    )
    return weights.select(
        "origin.source",
        "source_tokens",
        "share",
        "exponent",
        "weight",
        "quota",
        "epochs",
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Sample the mixture, returning one row per document and ``epoch`` with its ``progress`` and ``source_weight``.

    Each source's documents are hashed into blocks of about ``block_tokens``. Every epoch visits the blocks in a new
    pseudo-random order until the source's quota is exhausted; a document is sampled if its midpoint falls within
    the quota. A source therefore misses its quota by at most half a document, and its documents' sample counts differ
    by at most one. ``progress`` is the fraction of the quota consumed before a sample: when the corpus is sorted by
    it, every contiguous range follows the target weights.

    A null source is treated as a separate source. Rows with the same id and source are sampled together, with all
    null ids treated as equal. Documents without tokens do not count towards a quota and are not sampled. Tokens are
    counted during the scan, which needs about 15 times a text's size in memory. Texts are never truncated.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_tokens = scratch.table(_tokens_per_document(docs, tokens))
        weights = _compute_weights(
            scratch.table(_tokens_per_source(doc_tokens)), target
        ).where("quota > 0")
        candidates = (
            doc_tokens.join(weights, "origin")
            .withColumn(
                "block",
                F.pmod(
                    F.xxhash64(F.lit(seed), "id"),
                    F.ceil(F.col("source_tokens") / block_tokens),
                ),
            )
            .withColumn(
                "epoch",
                F.explode(F.sequence(F.lit(0), F.ceil("epochs").cast("int") - 1)),
            )
            .withColumn("turn", F.xxhash64(F.lit(seed), "origin", "epoch", "block"))
            .select("origin", "id", "tokens", "epoch", "turn", "quota", "weight")
        )
        candidate_offsets = with_offset(
            candidates, "origin", ["epoch", "turn", "id"], "tokens", scratch
        )
        sampled = materialize(
            candidate_offsets.where("2 * offset + tokens <= 2 * quota").select(
                "origin", "id", "epoch", "weight", F.expr("offset / quota AS progress")
            )
        )
    keyed_docs = docs.select(
        wrapped(), F.struct("source").alias("origin"), id_or_max().alias("id")
    )
    mixed = keyed_docs.join(sampled, ["id", "origin"])
    return unpack_row(
        mixed,
        epoch=F.col("epoch"),
        progress=F.col("progress"),
        source_weight=F.col("weight"),
    )
