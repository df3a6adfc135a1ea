"""Exact quantiles from value frequencies, without collecting a group's rows in one task.

Each window partition holds one row per distinct value. For amounts in cents and times in
hundredths, that cardinality is bounded by the value range rather than the number of rides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_values(
    df: DataFrame, keys: Sequence[str], value: Column, /, **aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, with named aggregates over its rows.

    ``value_count`` is the group's non-null count, and ``last_place`` is the 1-based ascending rank
    of the last row with this value. Group the result by ``keys`` to use ``value_at_rank``.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy("value")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    rank_cols = {
        "last_place": F.sum("frequency").over(cumulative_window),
        "value_count": F.sum("frequency").over(group_window),
    }
    return (
        df.withColumn("value", value)
        .groupBy(*keys, "value")
        .agg(F.count("value").alias("frequency"), *agg_exprs)
        .withColumns(rank_cols)
    )


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate for a group's value at ``rank``, an expression over ``value_count``."""
    return F.min(F.when(F.col("last_place") >= rank, F.col("value")))


def quartile(number: int) -> Column:
    """Return a group's quartile ``number`` using the nearest-rank method (rank rounded up)."""
    return value_at_rank(F.expr(f"({number} * value_count + 3) div 4"))


def median() -> Column:
    """Return a group's median as a double, averaging the two middle values for an even count."""
    return (quartile(2) + value_at_rank(F.expr("value_count div 2 + 1"))).cast(
        "double"
    ) / 2
