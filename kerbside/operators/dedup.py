"""Deduplication by key, and joins that separate new keys from existing ones.

``order`` lists the columns that uniquely order the rows of a key. Deduplication treats null keys
as equal, but the semi and anti joins never match a null key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.skew import salt


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the full first row for each key, plus named aggregates over all of the key's rows.

    Implemented as an aggregation, so each task emits one row per key regardless of duplicates.
    """
    return _deduplicate_by(F.min_by, rows, keys, order, aggregates)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the last row for each key; otherwise the same as ``keep_first``."""
    return _deduplicate_by(F.max_by, rows, keys, order, aggregates)


def mark_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, true for the first row of each key, keeping all rows.

    Rows are ranked within salt buckets, then only each bucket's first row is ranked across
    buckets, so no window partition holds an entire hot key.
    """
    salted_window = Window.partitionBy(*keys, "__salt").orderBy(*order)
    candidate_window = Window.partitionBy(*keys, "__lost_in").orderBy(*order)
    return (
        rows.withColumn("__salt", salt(rows, order))
        .withColumn(
            "__lost_in", F.when(F.row_number().over(salted_window) > 1, F.col("__salt"))
        )
        .withColumn(
            flag_col,
            F.isnull("__lost_in") & (F.row_number().over(candidate_window) == 1),
        )
        .drop("__salt", "__lost_in")
    )


def semi_join_on_key(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``existing`` whose key appears in ``incoming``.

    With few incoming keys, as in an incremental load, Spark broadcasts them and scans the existing
    table without shuffling it. Otherwise this is a regular shuffle join.
    """
    return existing.join(incoming.select(key).distinct(), key, "left_semi")


def anti_join_on_key(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose key does not appear in ``existing``."""
    return rows.join(existing.select(key), key, "left_anti")


def _deduplicate_by(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    payload = ", ".join(f"`{column}`" for column in rows.columns if column not in keys)
    selected_row = agg_func(F.expr(f"struct({payload})"), F.struct(*order)).alias(
        "__chosen"
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "__chosen.*", *aggregates)
    )
