"""Many-to-one joins on skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.llm.relay import n_partitions

SALTS_PER_PARTITION = 4


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with unique keys, salting on a hash of ``salt_by`` to distribute hot keys.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys need no extra copies.
    """
    n_salts = SALTS_PER_PARTITION * n_partitions(df)
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    salted_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], how).drop("salt")
