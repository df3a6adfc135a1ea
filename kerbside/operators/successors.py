"""Next-event lookup per key within a bounded time gap, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Length of a search period, as a multiple of the lookahead.
_LOOKAHEADS_PER_PERIOD = 16


def find_successors(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookahead: int,
    columns: Sequence[str],
) -> DataFrame:
    """Return each key and time that has a successor within ``lookahead``, with it as ``next``.

    ``time_col`` must be an integer. The struct ``next`` holds it and ``columns``, which break ties.

    Rows are deduplicated by key and time, then partitioned by period, so a window partition holds
    at most one row per time unit in the period. Rows near the start of a period are replicated to
    the previous period, so successors are found across period boundaries.
    """
    period_length = lookahead * _LOOKAHEADS_PER_PERIOD
    period_window = Window.partitionBy("period", *keys).orderBy(time_col)
    return (
        df.groupBy(time_col, *keys)
        .agg(F.min(F.struct(time_col, *columns)).alias("first"))
        .selectExpr(
            "*",
            f"explode(IF(pmod({time_col}, {period_length}) < {lookahead}, array(0, 1), array(0))) lent",
        )
        .selectExpr("*", f"floor({time_col} / {period_length}) - lent AS period")
        .withColumn("next", F.lead("first").over(period_window))
        .filter(f"lent = 0 AND next.{time_col} - {time_col} <= {lookahead}")
        .select(*keys, time_col, "next")
    )
