"""Queries that run each text operator on a directory of input tables with its production settings.

Queries that can be expressed in SQL have a reference ``.sql`` file of the same name next to this module. These are
written for DuckDB, favouring clarity over scalability, and the tests check each query against its reference.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volmill.llm.collocations import mine_collocations
from volmill.llm.columns import text_or_empty
from volmill.llm.embedding_dedup import embedding_components
from volmill.llm.exact_dedup import mark_exact_duplicates
from volmill.llm.jaccard_join import jaccard_components
from volmill.llm.licenses import scan_licenses
from volmill.llm.line_dedup import dedup_lines
from volmill.llm.mixing import MixTarget, mix_sources
from volmill.llm.packing import pack_sequences
from volmill.llm.quality import fit_quality, score_quality
from volmill.llm.sharding import assign_shards
from volmill.llm.suffix_dedup import remove_repeated_passages
from volmill.llm.tokens import Vocabulary
from volmill.llm.warc import (
    archived_pages,
    assemble_captures,
    read_records,
    resolve_revisits,
)
from volmill.llm.warc_writer import write_archives
from volmill.sources.datasets import table_path
from volmill.sources.scratch import ScratchSpace, materialize, create_scratch_folder

N_SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
MIXTURE = MixTarget(evening=0.75, passes=1.25)


def sql_statement(name: str) -> str:
    """Return the reference SQL for the named query."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read an input table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production tokenizer from the given directory, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the training split."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with lines within edit distance 1 of an earlier line removed."""
    return dedup_lines(read_table(spark, data_dir).select("doc_id", "text"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to 1.25x its size, with source weights mostly equalized and at most two epochs per source."""
    return mix_sources(read_table(spark, data_dir), MIXTURE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, data_dir)))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group."""
    return mark_exact_duplicates(read_table(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the known licences and notices detected in it."""
    return scan_licenses(read_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte substrings of earlier ones, with a digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position, size and checksum in eight shards balanced by row count."""
    text_bytes = text_or_empty().cast("binary")
    digest_columns = {
        "size": F.octet_length(text_bytes).cast("long") + 1,
        "text_crc32": F.crc32(text_bytes),
    }
    docs = (
        read_table(spark, data_dir)
        .withColumns(digest_columns)
        .select("doc_id", *digest_columns)
    )
    return assign_shards(docs, N_SHARDS, ties=list(digest_columns)).select(
        *docs.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    pieces = pack_sequences(read_table(spark, data_dir), default_vocabulary())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and connected component within its label, at a cosine similarity threshold of 0.98."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), label="label"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to four words that occur at least 30 times."""
    return mine_collocations(read_table(spark, data_dir))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back."""
    archive_dir = f"{create_scratch_folder(spark, 'archives')}/pages"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    with ScratchSpace(spark) as scratch:
        captures = assemble_captures(
            scratch.table(read_records(spark, archive_dir, keep_payloads=False))
        )
        resolved = resolve_revisits(materialize(archived_pages(captures)))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
