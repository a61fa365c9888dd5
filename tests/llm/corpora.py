"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volmill.sources.values import create_local_dataframe

SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ké",
    "lo",
    "mi",
    "nu",
    "pa",
    "ri",
    "sö",
    "ta",
    "vo",
    "wen",
    "zu",
]
# Column names that the operators use internally.
CLASHING_NAMES = [
    "row",
    "id",
    "key",
    "hash",
    "line",
    "range",
    "offset",
    "block",
    "origin",
    "tokens",
    "rank",
    "removed",
    "version",
    "winner",
    "text_sha256",
    "Shard",
    "slot",
    "epoch",
    "weight",
    "score",
    "quality",
    "component_id",
    "count",
    "a.b",
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from the rows and a DDL schema."""
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema)).repartition(
        3
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return table(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id long, text string, source string",
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to test for name collisions."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds are unlikely to share a sequence of consecutive words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed: int, n_words: int) -> str:
    """Generate a single line of random words."""
    return " ".join(words(seed, n_words))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a deterministically sorted list of tuples."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples by value, with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
