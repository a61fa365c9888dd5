"""Mine collocations: phrases whose words occur together far more often than separately.

Nearly all n-grams in a corpus are rare, so they are counted by fingerprint without materialising their text:

1. Each block of texts shuffles its n-gram fingerprints to their buckets, with a partial count and its block id.
2. Each bucket sums the counts and sends the frequent fingerprints back to their source blocks.
3. The blocks resolve those fingerprints against their texts and recount them by actual phrase.

A hash collision can only inflate a fingerprint's count, which the last step corrects, so all counts are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.llm.arrays import is_new, stable_argsort
from volmill.llm.blocks import (
    BLOCK_BYTES,
    ROW_OVERHEAD_BYTES,
    SEGMENTS_PER_BLOCK,
    assign_buckets,
)
from volmill.llm.columns import text_or_empty
from volmill.llm.lookups import salted_join
from volmill.llm.ngrams import NGrams, split_into_chunks
from volmill.llm.offsets import with_offset
from volmill.llm.relay import (
    MAX_FAN_OUT,
    PACKED_BATCH_SCHEMA,
    PackedShuffle,
    group_round_robin,
    n_partitions,
)
from volmill.session import temporary_setting
from volmill.sources.scratch import ScratchSpace, materialize

UNKNOWN_LANGUAGE = "und"
# A score is the Dice coefficient of a phrase's two parts, in millionths.
SCORE_SCALE = 1_000_000
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

SEGMENT_SCHEMA = "lang binary, lang_key long, text binary, n_own long, run long"
TAG_COUNT_SCHEMA = pa.schema(
    {
        "address": pa.uint32(),
        "tag": pa.uint32(),
        "block": pa.uint32(),
        "count": pa.uint8(),
    }
)
FREQUENT_TAG_SCHEMA = pa.schema(
    {"address": pa.uint32(), "bucket": pa.uint32(), "tag": pa.uint32()}
)
PHRASE_COUNT_SCHEMA = pa.schema(
    {"address": pa.uint32(), "spelling": pa.binary(), "count": pa.int64()}
)
# Per-block counts are stored in one byte and saturate at this value. A saturated count is treated as frequent.
SATURATED_COUNT = 255


def _chunks_to_segments(
    chunks: Iterator[dict], block_bytes: int, max_words: int
) -> Iterator[dict]:
    parts, total_bytes = [], 0
    for chunk in chunks:
        parts.append(chunk.pop("data"))
        if chunk.pop("is_last"):
            text, parts = b"".join(parts), []
            for segment, n_own in split_into_chunks(
                text, block_bytes // SEGMENTS_PER_BLOCK, max_words
            ):
                total_bytes += n_own + ROW_OVERHEAD_BYTES
                yield chunk | {
                    "text": segment,
                    "n_own": n_own,
                    "run": total_bytes // block_bytes,
                }


def _segment_into_runs(docs: DataFrame, block_bytes: int, max_words: int) -> DataFrame:
    """Split texts into segments, grouped into numbered runs of ``block_bytes`` within each input partition (``part``).

    Long texts are passed to Python in chunks, because the JVM would copy the whole text several times in transfer.
    """

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for _, run in groupby(
            _chunks_to_segments(chunks, block_bytes, max_words), itemgetter("run")
        ):
            yield pa.RecordBatch.from_pylist(list(run))

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        lang.cast("binary"), F.xxhash64(lang), text_or_empty().cast("binary")
    )
    chunk_exprs = [
        f"substring(text, at + 1, {BLOCK_BYTES}) AS data",
        f"at + {BLOCK_BYTES} >= length(text) AS is_last",
    ]
    return (
        texts.toDF("lang", "lang_key", "text")
        .withColumn(
            "at",
            F.expr(
                f"explode_outer(sequence(0, greatest(length(text) - 1, 0), {BLOCK_BYTES}))"
            ),
        )
        .selectExpr("lang", "lang_key", *chunk_exprs)
        .mapInArrow(segment_partition, SEGMENT_SCHEMA)
        .withColumn("part", F.spark_partition_id())
    )


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = [
            *np.flatnonzero(is_new(batch["block"].to_numpy())),
            batch.num_rows,
        ]
        yield from (batch[start:end] for start, end in pairwise(boundaries))


def _sum_phrase_counts(spellings: pa.Table) -> pa.Table:
    sums = spellings.group_by(["address", "spelling"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return sums.rename_columns({"count_sum": "count"})


@dataclass(frozen=True)
class _PhraseCounter:
    """The per-block and per-bucket stages of counting phrases in a corpus."""

    min_count: int
    max_words: int
    sightings: PackedShuffle
    verdicts: PackedShuffle
    spellings: PackedShuffle

    def _keys(self, ngrams: NGrams, starts: np.ndarray, n: int) -> np.ndarray:
        return assign_buckets(
            ngrams.fingerprints(starts, n), self.sightings.n_addresses
        )

    def _sighted(self, texts: pa.Table, block_id: int) -> pa.Table:
        ngrams, tag_counts = NGrams(texts), []
        for n in range(1, self.max_words + 1):
            keys, counts = np.unique(
                self._keys(ngrams, ngrams.starts(n), n), return_counts=True
            )
            key_columns = [(keys >> 32).astype(np.uint32), keys.astype(np.uint32)]
            block_ids = np.full(len(keys), block_id, np.uint32)
            capped_counts = np.minimum(counts, SATURATED_COUNT).astype(np.uint8)
            tag_counts.append(
                pa.table(
                    [*key_columns, block_ids, capped_counts], schema=TAG_COUNT_SCHEMA
                )
            )
        return pa.concat_tables(tag_counts)

    def report(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit fingerprint counts pre-aggregated per block, so even a fingerprint found in every text causes no skew."""
        for block_id, parts in groupby(
            _split_batches_by_block(batches), lambda part: part["block"][0].as_py()
        ):
            yield from self.sightings.send(
                self._sighted(pa.Table.from_batches(parts), block_id), block_id
            ).to_batches()

    def judge(self, bucket_key: tuple[pa.Scalar, ...], packed: pa.Table) -> pa.Table:
        """Find the frequent fingerprints in a bucket and send them back to their source blocks."""
        tag_counts = self.sightings.open(packed)
        order = stable_argsort(tag_counts["tag"].to_numpy()).astype(np.int32)
        starts = np.flatnonzero(is_new(tag_counts["tag"].to_numpy()[order]))
        counts = tag_counts["count"].to_numpy()[order]
        is_frequent = np.add.reduceat(counts, starts, dtype=np.int64) >= self.min_count
        is_frequent |= np.logical_or.reduceat(counts == SATURATED_COUNT, starts)
        frequent = tag_counts.take(
            order[np.repeat(is_frequent, np.diff(starts, append=len(order)))]
        )
        frequent_tags = frequent.select(["block", "address", "tag"]).rename_columns(
            FREQUENT_TAG_SCHEMA.names
        )
        return self.verdicts.send(frequent_tags, bucket_key[0].as_py())

    def spell(
        self, block_key: tuple[pa.Scalar, ...], texts: pa.Table, packed: pa.Table
    ) -> pa.Table:
        """Emit the phrases matching a block's frequent fingerprints, plus its word count under the empty phrase."""
        frequent_tags = self.verdicts.open(packed)
        frequent_keys = pa.array(
            frequent_tags["bucket"].to_numpy().astype(np.uint64) << 32
            | frequent_tags["tag"].to_numpy()
        )
        ngrams, phrase_counts = NGrams(texts), []
        for n in range(self.max_words + 1):
            starts = ngrams.starts(n)
            keys = self._keys(ngrams, starts, n)
            selection = (
                pc.is_in(keys, frequent_keys).to_numpy(zero_copy_only=False)
                if n
                else slice(None)
            )
            phrase_counts.append(
                ngrams.spell(
                    starts[selection], n, (keys[selection] >> 32).astype(np.uint32)
                )
            )
        return self.spellings.send(
            pa.concat_tables(phrase_counts), block_key[0].as_py()
        )

    def total(self, packed: pa.Table) -> pa.Table:
        """Return a bucket's phrases whose exact count is at least ``min_count``."""
        sums = _sum_phrase_counts(self.spellings.open(packed))
        return sums.filter(pc.field("count") >= self.min_count).select(
            ["spelling", "count"]
        )

    def run(self, blocks: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the ``spelling`` and ``count`` of all frequent phrases.

        The frequent tags are materialised so that the largest shuffle can be released.
        """
        buckets = group_round_robin(
            self.sightings.deliver(blocks.mapInArrow(self.report, PACKED_BATCH_SCHEMA)),
            "station",
        )
        frequent_tags = scratch.table(
            buckets.applyInArrow(
                lambda key, packed: self.judge(key, packed), PACKED_BATCH_SCHEMA
            )
        )
        cogrouped = group_round_robin(blocks, "block").cogroup(
            group_round_robin(self.verdicts.deliver(frequent_tags), "station")
        )
        phrase_counts = cogrouped.applyInArrow(
            lambda key, texts, packed: self.spell(key, texts, packed),
            PACKED_BATCH_SCHEMA,
        )
        buckets = group_round_robin(
            self.spellings.deliver(phrase_counts, _sum_phrase_counts), "station"
        )
        return buckets.applyInArrow(
            lambda packed: self.total(packed), "spelling binary, count long"
        )


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return, per ``lang``, every ``phrase`` of up to ``max_words`` words that occurs at least ``min_count`` times.

    Each row also has ``n_words`` and an exact ``count``, which includes overlapping occurrences. The empty phrase
    holds the total word count of its language.

    A null language becomes 'und', null and empty texts have no words, and duplicate rows are each counted. Long texts are
    split into overlapping segments, so task memory is about 30 times ``block_bytes`` or three times the longest text.
    """
    if min(min_count, max_words) < 1 or block_bytes < SEGMENTS_PER_BLOCK or fan_out < 2:
        raise ValueError("min_count, max_words, block_bytes and fan_out are too small")
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch, temporary_setting(
        spark, ARROW_BATCH_BYTES_CONF, str(BLOCK_BYTES)
    ):
        segments = scratch.table(_segment_into_runs(docs, block_bytes, max_words))
        stats = segments.agg(
            F.max("part") + 1, F.max("run") + 1, F.sum("n_own")
        ).first()
        n_parts, n_runs, n_bytes = (value or 0 for value in stats)
        n_buckets = max(n_bytes // block_bytes + 1, n_partitions(docs))
        counter = _PhraseCounter(
            min_count,
            max_words,
            PackedShuffle(TAG_COUNT_SCHEMA, n_buckets, fan_out),
            PackedShuffle(FREQUENT_TAG_SCHEMA, n_runs * n_parts, fan_out),
            PackedShuffle(PHRASE_COUNT_SCHEMA, n_buckets, fan_out),
        )
        totals = counter.run(
            segments.withColumn("block", F.col("run") * n_parts + F.col("part")),
            scratch,
        )
        return materialize(
            totals.withColumn(
                "phrase", F.substring_index(F.col("spelling").cast("string"), "\n", 1)
            ).selectExpr(
                "string(substring(spelling, octet_length(phrase) + 2)) AS lang",
                "phrase",
                "regexp_count(phrase, '[^ ]+') AS n_words",
                "count",
            )
        )


def _drop_fragments(candidates: DataFrame, fragment_pct: int) -> DataFrame:
    """Drop phrases that occur within a single longer candidate at least ``fragment_pct`` percent of the time."""
    max_parent_counts = (
        candidates.where("n_words > 2")
        .withColumn("size", F.expr("explode(sequence(2, n_words - 1))"))
        .withColumn("end", F.expr("explode(sequence(size, n_words))"))
        .groupBy(
            "lang",
            F.expr(
                "substring_index(substring_index(phrase, ' ', end), ' ', -size) AS phrase"
            ),
        )
        .agg(F.max("a").alias("within"))
    )
    is_standalone = f"100 * CAST(coalesce(within, 0) AS DECIMAL(20)) < {fragment_pct:d} * CAST(a AS DECIMAL(20))"
    return (
        candidates.join(max_parent_counts, ["lang", "phrase"], "left")
        .where(is_standalone)
        .drop("within")
    )


def score_phrases(phrases: DataFrame, fragment_pct: int = 80) -> DataFrame:
    """Score multi-word ``frequent_phrases`` by their lowest-scoring split, and drop fragments of longer phrases.

    ``a`` is the phrase count, ``l`` and ``r`` the counts of its left and right parts, and ``n`` the language's word
    count. Ties between splits go to the leftmost. Decimal arithmetic keeps the result exact for any counts.
    """
    candidates = phrases.where("n_words >= 2").withColumnRenamed("count", "a")
    stack_args = "'l', substring_index(phrase, ' ', k), 'r', substring_index(phrase, ' ', k - n_words), 'n', ''"
    parts = (
        _drop_fragments(candidates, fragment_pct)
        .withColumn("k", F.expr("explode(sequence(1, n_words - 1))"))
        .selectExpr(
            "lang", "phrase", "a", "k", f"stack(3, {stack_args}) AS (side, part)"
        )
    )
    part_counts = salted_join(
        parts,
        phrases.selectExpr("lang", "phrase AS part", "count"),
        ["lang", "part"],
        "phrase",
    )
    splits = part_counts.repartition("lang", "phrase").groupBy(
        "lang", "phrase", "a", "k"
    )
    scored = splits.agg(
        *(F.expr(f"max(IF(side = '{side}', count, NULL)) AS {side}") for side in "lrn")
    ).withColumn(
        "score",
        F.expr(
            f"({2 * SCORE_SCALE} * CAST(a AS DECIMAL(20))) div (CAST(l AS DECIMAL(20)) + r)"
        ),
    )
    min_splits = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r", "n")).alias("cut")
    )
    return min_splits.select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score"
    )


def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 30,
    max_words: int = 4,
    fragment_pct: int = 80,
) -> DataFrame:
    """Return the ``top`` rows of ``score_phrases`` for each language, with their ``rank``.

    Score ties are broken by descending count, then by phrase in byte order. Nulls, empty texts and duplicate rows
    are handled as in ``frequent_phrases``. Languages without a frequent phrase are omitted.
    """
    scored = score_phrases(frequent_phrases(docs, min_count, max_words), fragment_pct)
    with ScratchSpace(docs.sparkSession) as scratch:
        # Rank with a running count over range partitions to avoid sending all of a large language's phrases to one task.
        with_sort_keys = scratch.table(
            scored.selectExpr("*", "-score AS weakness", "-a AS rarity", "1 AS one")
        )
        ranked = with_offset(
            with_sort_keys, "lang", ["weakness", "rarity", "phrase"], "one", scratch
        )
        rank = (F.col("offset") + 1).alias("rank")
        return materialize(
            ranked.where(F.col("offset") < top).select(
                "lang", rank, *scored.columns[1:]
            )
        )
