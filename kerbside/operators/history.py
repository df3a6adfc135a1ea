"""SCD Type 2 version history built from repeated observations of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.moments import period_index
from kerbside.operators.dedup import keep_last


def build_version_history(
    df: DataFrame, key: str, order: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row for each change to a key's ``tracked_cols``.

    ``order`` must start with a timestamp; only the last row per key and timestamp is used. The
    result has ``version_no``, ``valid_from``, ``valid_to``, and the structs ``now`` and ``before``.

    No window partition holds all rows of a key. Changes are detected within hourly buckets, and
    the window across buckets sees only one summary row per hour.
    """
    timestamp_col = order[0]
    hour_window = Window.partitionBy(key, "hour").orderBy("valid_from")
    candidates = (
        keep_last(df.select(key, *order, *tracked_cols), [key, timestamp_col], order)
        .select(
            key,
            period_index(timestamp_col, 3600).alias("hour"),
            F.col(timestamp_col).alias("valid_from"),
            F.struct(*tracked_cols).alias("now"),
        )
        # The join below infers this filter for one side only. Adding it here allows shuffle reuse.
        .filter("hour IS NOT NULL")
        .withColumn("before", F.lag("now").over(hour_window))
        .filter("NOT now <=> before")
        .withColumns(
            {
                "place": F.row_number().over(hour_window),
                "valid_to": F.lead("valid_from").over(hour_window),
            }
        )
    )

    # An hour's first row is a change only if it differs from the previous hour's last row.
    key_window = Window.partitionBy(key).orderBy("hour")
    later_hours_window = key_window.orderBy(F.desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_versions = F.expr("sum(candidates - int(continues))").over(key_window)
    hourly_summary = (
        candidates.groupBy(key, "hour")
        .agg(
            F.count("*").alias("candidates"),
            F.min_by("now", "place").alias("opening"),
            F.max_by("now", "place").alias("closing"),
            F.min("valid_from").alias("first_at"),
            F.min("valid_to").alias("second_at"),
        )
        .withColumn("carried", F.lag("closing").over(key_window))
        .withColumn("continues", F.expr("opening <=> carried"))
        .select(
            key,
            "hour",
            "carried",
            "continues",
            (cumulative_versions - F.col("candidates")).alias("offset"),
            F.expr("min(IF(continues, second_at, first_at))")
            .over(later_hours_window)
            .alias("next_change"),
        )
    )
    return (
        candidates.join(hourly_summary.hint("merge"), [key, "hour"])
        .filter("place > 1 OR NOT continues")
        .selectExpr(
            key,
            "offset + place AS version_no",
            "valid_from",
            "coalesce(valid_to, next_change) AS valid_to",
            "now",
            "coalesce(before, carried) AS before",
        )
    )
