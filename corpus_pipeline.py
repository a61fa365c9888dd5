"""Turn raw documents into packed training sequences using five stages of ``volmill.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns, including extra columns of any name.
Empty input produces empty output at every stage, and long texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volmill.llm.columns import unpack_row, wrapped
from volmill.llm.jaccard_join import drop_near_duplicates
from volmill.llm.line_dedup import dedup_lines
from volmill.llm.mixing import MixTarget, mix_sources
from volmill.llm.packing import pack_sequences
from volmill.llm.quality import fit_quality, score_quality
from volmill.llm.queries import default_vocabulary, read_table, training_labels
from volmill.session import build_session
from volmill.sources.scratch import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the input labels and keep the rows it accepts.

    Null and empty texts are rejected. Predictions depend only on the text, so duplicate rows get the same result.
    """
    model = fit_quality(read_table(spark, sf_dir), training_labels(spark, sf_dir))
    return unpack_row(
        score_quality(docs.select(wrapped(), "text"), model).where("predicted = 1")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, update ``n_chars`` and drop documents that become blank as a result.

    Documents with no removed lines, including null and empty texts, pass through unchanged. Identical rows with the
    same id have the same lines removed.
    """
    deduped = dedup_lines(docs.select(wrapped(), "doc_id", "text")).withColumn(
        "is_cut", F.size("removed_lines") > 0
    )
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(F.col("is_cut"), n_chars).otherwise(
            F.col("row.n_chars")
        )
    return unpack_row(
        deduped.where(~F.col("is_cut") | F.col("text").rlike(r"\S")), **updates
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their temperature-scaled weights, emitting one row each time a document is sampled.

    Documents with no words are dropped. Null is treated as a separate source, and rows with the same id and source are
    sampled together.
    """
    return unpack_row(
        mix_sources(
            docs.select(wrapped(), "doc_id", "text", "source"), MixTarget(evening=0.75)
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and rows without text, and return segments with token ids and a checksum."""
    return pack_sequences(docs, default_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result before releasing the previous one."""
    docs = read_table(spark, sf_dir)
    scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        previous_scratch = scratch
        scratch = ScratchSpace(spark)
        docs = scratch.table(stage(spark, docs, sf_dir))
        previous_scratch.remove()
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed segments to Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    run(build_session(local_cores=args.local), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
