"""Salted joins for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"
_SALTS_PER_PARTITION = 4


def salt(df: DataFrame, spread_by: Sequence[str]) -> Column:
    """Return a deterministic salt that distributes a key's rows across all shuffle partitions.

    The salt is a hash of the row's values, so a retried task sends each row to the same partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*spread_by), F.lit(num_partitions * _SALTS_PER_PARTITION))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per key, using salting to split hot keys.

    Adaptive query execution cannot split a skewed join whose other side is a fresh aggregate, so
    ``df`` is salted by ``spread_by``. Each lookup row is replicated only for the salts its key
    uses, which leaves rare keys unreplicated.
    """
    salted = df.withColumn(_SALT, salt(df, spread_by))
    salts_by_key = salted.groupBy(*keys).agg(F.collect_set(_SALT).alias(_SALT))
    # Both sides have one row per key and are already partitioned by it, so a broadcast won't help.
    salted_lookup = salts_by_key.join(lookup.hint("merge"), list(keys)).withColumn(
        _SALT, F.explode(_SALT)
    )
    return salted.join(salted_lookup, [*keys, _SALT], how).drop(_SALT)
