"""Prefix filtering for regions whose documents are all far from every pivot because they share only boilerplate.

Within a region, shingles that occur in exactly the same documents form one passage. Passages are ordered by rarity,
and each matching pair is assigned to the group of its rarest shared passage. In that group a document's rarer passages
are dropped, which uses part of the distance budget for a match. It therefore joins fewer groups at each level.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.llm.arrays import binary_column, byte_view, lengths_to_offsets
from volmill.sources.scratch import ScratchSpace

HASH_BYTES = 8


def _unpack_hashes(hashes: pa.Array) -> pa.Array:
    data, offsets = byte_view(hashes)
    return pa.ListArray.from_arrays(
        (offsets // HASH_BYTES).astype(np.int32), data.view(np.int64)
    )


def _pack_hashes(hashes: pa.Array) -> pa.Array:
    return binary_column(
        hashes.flatten().to_numpy(),
        lengths_to_offsets(hashes.value_lengths().to_numpy()),
    )


def _rank_shingles_by_rarity(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each document's shingles ``ranked`` by document frequency and passage, dropping those unique in the region."""
    shingle = F.explode(F.arrow_udf(_unpack_hashes, "array<long>")("shared")).alias(
        "shingle"
    )
    doc_shingles = scratch.table(members.select("region", "doc_id", shingle))
    aggregations = F.count("*").alias("n_holders"), F.bit_xor(
        F.xxhash64("doc_id")
    ).alias("passage")
    passages = scratch.table(
        doc_shingles.groupBy("region", "shingle")
        .agg(*aggregations)
        .where("n_holders > 1")
    )
    return (
        doc_shingles.join(passages, ["region", "shingle"])
        .groupBy("region", "doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("n_holders", "passage", "shingle"))
            ).alias("ranked")
        )
    )


def passage_groups(
    members: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per ``region`` member and ``passage_group`` in which it could have a match.

    Each row's ``shared`` hashes start at the group's passage and, given its ``n_shingles``, are enough to match the
    group's smallest set. Every matching pair appears in one group with its full intersection. Other columns are kept.
    """
    num, den = threshold.as_integer_ratio()
    passage_starts = F.expr(f"""filter(
            transform(ranked, (entry, i) -> named_struct('passage', entry.passage, 'skipped', i)),
            (entry, i) -> NOT entry.passage <=> get(ranked, i - 1).passage
                AND {den}L * (size(ranked) - i) >= {num} * n_shingles
        )""")
    ranked_columns = {
        "shared": F.arrow_udf(_pack_hashes, "binary")("ranked.shingle"),
        "starts": passage_starts,
    }
    with ScratchSpace(members.sparkSession) as ranking_scratch:
        ranked = members.drop("shared").join(
            _rank_shingles_by_rarity(members, ranking_scratch), ["region", "doc_id"]
        )
        ranked = scratch.table(
            ranked.withColumns(ranked_columns | {"n_shared": F.size("ranked")}).drop(
                "ranked"
            )
        )

    candidates = ranked.select(
        "region", "doc_id", "n_shingles", "n_shared", F.inline("starts")
    )
    candidates = candidates.withColumn("passage_group", F.xxhash64("region", "passage"))
    group_stats = candidates.groupBy("passage_group").agg(
        F.min("n_shingles").alias("smallest"), F.count("*").alias("n")
    )
    eligible_groups = (
        candidates.join(scratch.table(group_stats.where("n > 1")), "passage_group")
        .where(
            f"{num + den}L * (n_shared - skipped) >= {num} * (n_shingles + smallest)"
        )
        .groupBy("region", "doc_id")
        .agg(F.collect_list(F.struct("passage_group", "skipped")).alias("groups"))
    )
    assigned = scratch.table(
        ranked.select(members.columns).join(eligible_groups, ["region", "doc_id"])
    )
    return (
        assigned.select(*members.columns, F.inline("groups"))
        .withColumn("shared", F.expr(f"substring(shared, {HASH_BYTES} * skipped + 1)"))
        .drop("skipped")
    )
