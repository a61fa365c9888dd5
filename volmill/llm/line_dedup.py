"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines are within ``k`` edits only if deleting up to ``k`` characters from each gives the same variant (Bocek et
al., "Fast Similarity Search in Large Dictionaries", 2007). Every step is a DataFrame operation:

1. Deduplicate identical lines, keeping the first occurrence.
2. Prune lines that share no segment with any other line, since they cannot be near duplicates.
3. Generate a hash key for every deletion variant of the remaining lines, at a constant cost per variant.
4. Join on the variant key, pairing each line only with the earliest line that has compatible deletions.
5. Verify the edit distance of each candidate pair and remove the later line.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volmill.llm.columns import (
    fingerprint,
    id_or_max,
    let,
    text_or_empty,
    unpack_row,
    wrapped,
)
from volmill.sources.scratch import ScratchSpace, materialize

CHUNK_CHARS = 64
DOCUMENT_KEY = ["id", "version"]
LINE_KEY = ["hash", "check"]


def _with_document_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        *extra_cols,
        id_or_max().alias("id"),
        F.xxhash64(text_or_empty()).alias("version"),
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _trim_line(line: Column) -> Column:
    is_padded = (
        F.ascii(line).isin(9, 13, 32)
        | line.endswith(" ")
        | line.endswith("\t")
        | line.endswith("\r")
    )
    return F.when(is_padded, F.btrim(line, F.lit(" \t\r"))).otherwise(line)


def _split_chunks(line: Column | str) -> Column:
    return F.regexp_extract_all(line, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share one (Li et al., "Pass-Join", 2011).

    When the shorter line is split into ``max_edits + 1`` segments, at least one appears unchanged in the longer line
    at nearly the same position. The length difference is not known in advance, so every ``length_diff`` is tried.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = F.col("length").cast("long") - length_diff
        bounds = [
            (shorter_length * i / (max_edits + 1)).cast("int")
            for i in range(max_edits + 2)
        ]
        for i in range(max_edits + 1):
            for shift in range(
                max(-i, length_diff - max_edits + i),
                min(i, length_diff + max_edits - i) + 1,
            ):
                segment = F.substr(
                    "line", bounds[i] + shift + 1, bounds[i + 1] - bounds[i]
                )
                keys.append(F.xxhash64(shorter_length, F.lit(i), segment))
    return F.array(*keys)


def _line_occurrences(
    texts: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return the position (``place``), fingerprint and blocking keys (``segments``) of every non-blank line."""
    lines = (
        texts.select(
            *DOCUMENT_KEY,
            F.posexplode(F.transform(_split_lines(F.col("text")), _trim_line)).alias(
                "line_no", "line"
            ),
        )
        .where("line <> ''")
        .withColumn("length", F.length("line"))
    )
    is_fuzzy = F.lit(max_edits > 0) & (F.col("length") >= min_fuzzy_chars)
    return lines.withColumns(fingerprint("line")).select(
        *LINE_KEY,
        F.struct(*DOCUMENT_KEY, "line_no").alias("place"),
        F.when(is_fuzzy, _segment_keys(max_edits)).alias("segments"),
    )


def _filter_shared_keys(df: DataFrame, id_col: str, scratch: ScratchSpace) -> DataFrame:
    """Keep rows whose ``key`` occurs with more than one distinct ``id_col`` value.

    Hot keys are partially aggregated before the shuffle and split in the join.
    """
    key_flags = df.groupBy("key").agg(
        (F.min(id_col) != F.max(id_col)).alias("is_shared")
    )
    shared_keys = scratch.table(key_flags.where("is_shared").select("key"))
    return df.join(shared_keys, "key", "left_semi")


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return a compact id, the first ``place`` and the text of each distinct line sharing a segment with another."""
    segments = distinct_lines.select("hash", F.explode("segments").alias("key"))
    positions = distinct_lines.join(
        _filter_shared_keys(segments, "hash", scratch), "hash", "left_semi"
    ).select("first.*")
    line_numbers = positions.groupBy(DOCUMENT_KEY).agg(
        F.collect_list("line_no").alias("wanted")
    )
    selected_lines = let(
        _split_lines(F.col("text")),
        lambda lines: F.transform(
            "wanted",
            lambda i: F.struct(i.alias("line_no"), _trim_line(lines[i]).alias("line")),
        ),
    )
    candidates = texts.join(line_numbers, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, F.inline(selected_lines)
    )
    position = F.struct(*DOCUMENT_KEY, "line_no").alias("place")
    return scratch.table(
        candidates.select(
            F.monotonically_increasing_id().alias("line_id"), position, "line"
        )
    )


def _delete_char(line: Column | str, index: Column) -> Column:
    return F.concat(F.substr(line, F.lit(1), index), F.substr(line, index + 2))


def _last_gap() -> Column:
    """Return the last deletion position, or 0. Deleting left to right generates each variant only once."""
    return F.coalesce(F.array_max("gaps"), F.lit(0))


def _deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the hash ``key`` and deletion positions (``gaps``) of each variant with up to ``max_edits`` deletions.

    A key is the XOR of a variant's chunk hashes. Chunks before the last deletion are unchanged and those after it
    are shifted by one character, so with two running XORs only one chunk needs hashing per variant.
    """
    base_variants = [
        candidates.select("line_id", "line", F.array().cast("array<int>").alias("gaps"))
    ]
    for _ in range(max_edits - 1):
        deletions = base_variants[-1].withColumn(
            "gap", F.explode(F.sequence(_last_gap(), F.length("line")))
        )
        updated_cols = {
            "line": _delete_char("line", F.col("gap")),
            "gaps": F.array_append("gaps", F.col("gap")),
        }
        base_variants.append(
            deletions.where("gap < length(line)").withColumns(updated_cols).drop("gap")
        )

    def hash_chunk(chunk: Column) -> Column:
        return F.xxhash64("chunk_no", chunk).bitwiseXOR(
            F.xxhash64("chunk_no", F.lit(""))
        )

    chunk_window = Window.partitionBy("line_id", "gaps").orderBy("chunk_no")
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunks = (
        reduce(DataFrame.union, base_variants)
        .select(
            "line_id",
            "gaps",
            F.posexplode(_split_chunks("line")).alias("chunk_no", "chunk"),
        )
        .withColumn(
            "widened",
            F.concat(
                "chunk", F.substring(F.lead("chunk", 1, "").over(chunk_window), 1, 1)
            ),
        )
        .withColumns(
            {
                "aligned": hash_chunk(F.col("chunk")),
                "shifted": hash_chunk(F.substr("widened", F.lit(2))),
            }
        )
        .withColumn(
            "before",
            F.bit_xor("aligned").over(running_window).bitwiseXOR(F.col("aligned")),
        )
        .withColumn(
            "after",
            F.bit_xor("shifted")
            .over(full_window)
            .bitwiseXOR(F.bit_xor("shifted").over(running_window)),
        )
        .withColumn("width", F.length("chunk"))
    )
    # Deleting just past the end of an unmodified line yields the line itself (the zero-deletion variant).
    last_index = F.col("width") - F.expr("IF(widened = chunk AND size(gaps) = 0, 0, 1)")
    deletion_pos = F.col("chunk_no") * CHUNK_CHARS + F.col("index")
    key = F.expr("before ^ after").bitwiseXOR(
        hash_chunk(_delete_char("widened", F.col("index")))
    )
    deletions = F.when(
        F.expr("index < width"), F.concat("gaps", F.array(deletion_pos))
    ).otherwise(F.col("gaps"))
    return (
        chunks.withColumn("index", F.explode(F.sequence(F.lit(0), last_index)))
        .where(deletion_pos >= _last_gap())
        .select("line_id", key.alias("key"), deletions.alias("gaps"))
    )


def _find_candidate_pairs(
    variants: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Pair each ``place`` with an earlier ``partner`` that shares a variant, avoiding an all-pairs join per variant.

    A deletion position common to both lines counts as one substitution, and any other as one insertion or deletion.
    The earliest line can therefore represent all lines with the same variant, common positions and deletion count.
    """
    subset_mask = F.explode(F.expr("sequence(0, shiftleft(1, size(gaps)) - 1)"))
    deletion_subsets = variants.withColumn("subset", subset_mask).selectExpr(
        "key",
        "place",
        "size(gaps) AS n_gaps",
        "filter(gaps, (gap, i) -> getbit(subset, i) = 1) AS common",
    )
    earliest = deletion_subsets.groupBy(
        "key", "common", F.col("n_gaps").alias("partner_gaps")
    ).agg(F.min("place").alias("partner"))
    return (
        deletion_subsets.join(scratch.table(earliest), ["key", "common"])
        .where(
            f"partner < place AND n_gaps + partner_gaps - size(common) <= {max_edits}"
        )
        .select("place", "partner")
        .distinct()
    )


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common leading chunks from two strings and reverse them. Both steps preserve edit distance."""
    chunks_match = F.zip_with(
        _split_chunks(pair[0]),
        _split_chunks(pair[1]),
        lambda left, right: left.eqNullSafe(right),
    )
    start = (
        F.array_position(F.array_append(chunks_match, False), False).cast("int") - 1
    ) * CHUNK_CHARS + 1
    return let(
        start,
        lambda pos: F.transform(pair, lambda line: F.reverse(F.substr(line, pos))),
    )


def _is_within_edit_distance(left_col: str, right_col: str, max_edits: int) -> Column:
    """Check edit distance on the differing middle only, as Spark's levenshtein is quadratic even with a threshold."""
    trimmed_pair = let(
        _strip_prefix_and_reverse(F.array(left_col, right_col)),
        _strip_prefix_and_reverse,
    )
    return (
        let(trimmed_pair, lambda pair: F.levenshtein(pair[0], pair[1], max_edits)) >= 0
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the first position of each distinct line that is within ``max_edits`` of an earlier line."""
    shared_variants = _filter_shared_keys(
        _deletion_variants(candidates, max_edits), "line_id", scratch
    )
    variants = scratch.table(
        shared_variants.join(candidates.select("line_id", "place"), "line_id")
    )
    return (
        _find_candidate_pairs(variants, max_edits, scratch)
        .join(
            candidates.selectExpr("place AS partner", "line AS partner_line"), "partner"
        )
        .join(candidates, "place")
        .where(_is_within_edit_distance("line", "partner_line", max_edits))
        .select("place")
    )


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return the line numbers to drop, as ``removed``, for each document that has duplicate lines."""
    with ScratchSpace(texts.sparkSession) as scratch:
        occurrences = scratch.table(
            _line_occurrences(texts, max_edits, min_fuzzy_chars)
        )
        distinct_lines = scratch.table(
            occurrences.groupBy(LINE_KEY).agg(
                F.min("place").alias("first"),
                F.count("*").alias("n"),
                F.any_value("segments").alias("segments"),
            )
        )
        repeated_lines = distinct_lines.where("n > 1").select(*LINE_KEY, "first")
        positions = (
            occurrences.join(repeated_lines, LINE_KEY)
            .where("place <> first")
            .select("place")
        )
        if max_edits:
            positions = positions.union(
                _find_near_duplicate_lines(
                    _find_candidate_lines(texts, distinct_lines, scratch),
                    max_edits,
                    scratch,
                )
            )
        removed = F.array_sort(F.collect_set("line_no")).alias("removed")
        return materialize(
            positions.select("place.*").groupBy(DOCUMENT_KEY).agg(removed)
        )


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 20
) -> DataFrame:
    """Remove duplicate lines from each document's ``text`` and list their zero-based numbers in ``removed_lines``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. A line is removed if
    an earlier input line, ordered by ``doc_id`` and line number, is identical, or if both have at least
    ``min_fuzzy_chars`` characters and differ by at most ``max_edits`` insertions, deletions or substitutions.
    A line of ``n`` characters has about ``n ** max_edits`` variants, so values above 1 only suit short lines.

    Blank lines and null or empty texts are preserved; a document with every line removed becomes empty. Null ids
    sort last, and different texts with the same id are ordered by hash. Rows with the same id and text are treated
    as one document and get the same result. Each text is split and rejoined in a single task, so the executor heap
    must be several times the size of the longest text.
    """
    if not 0 <= max_edits < min_fuzzy_chars:
        raise ValueError("max_edits must be at least 0 and less than min_fuzzy_chars")
    duplicates = _find_duplicate_lines(
        _with_document_key(docs, text_or_empty().alias("text")),
        max_edits,
        min_fuzzy_chars,
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    text = F.col("row.text").cast("string")
    return unpack_row(
        _with_document_key(docs, wrapped()).join(duplicates, DOCUMENT_KEY, "left"),
        text=F.when(F.isnull("removed"), text).otherwise(
            let(_split_lines(text), join_remaining_lines)
        ),
        removed_lines=F.coalesce("removed", F.array().cast("array<int>")),
    )
