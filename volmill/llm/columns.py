"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def id_or_max() -> Column:
    """Return ``doc_id`` as a sort key, replacing nulls with ``MAX_ID`` so that they sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))


def fingerprint(*cols: Column | str) -> dict[str, Column]:
    """Return a 128-bit hash as two 64-bit columns. A single 64-bit hash would collide across billions of values."""
    return {"hash": F.xxhash64(*cols), "check": F.xxhash64(F.lit("check"), *cols)}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly or inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def wrapped() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``outputs``, overwriting any input column of the same name."""
    inputs = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            inputs | {name: value.alias(name) for name, value in outputs.items()}
        ).values()
    )
