"""Distributed suffix array construction by prefix doubling, using only DataFrame operations.

Ranks preserve sort order but are not consecutive, so assigning them avoids a single-task
bottleneck. Identical suffixes share a rank: a sequence with a billion duplicates contributes only
one row to each sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.sources.storage import Scratch

# The running maximum is computed within blocks of 2**16 ranks, then across blocks.
_BLOCK_BITS = 16


def build_suffix_and_lcp_arrays(
    symbols_df: DataFrame, sequence_cols: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Build the suffix array and longest common prefix (LCP) array for a set of sequences.

    ``symbols_df`` has one row per consecutive ``position`` of each sequence (identified by
    ``sequence_cols``), with the symbol encoded as a non-negative ``rank``. The first result has the
    same rows with the rank of the full suffix. The second has each distinct suffix ``rank`` and, in
    ``shared``, its LCP length with the preceding rank.

    Each iteration doubles the prefix length, until the number of distinct ranks stops growing.
    """
    sequence_window = Window.partitionBy(*sequence_cols).orderBy("position")
    rank_tables: list[DataFrame] = []
    suffixes_df = symbols_df
    prev_rank_count = symbols_df.select("rank").distinct().count()
    while True:
        tail_rank = F.lead("rank", 1 << len(rank_tables), -1).over(sequence_window)
        rank_pairs_df = suffixes_df.withColumn("tail", tail_rank).withColumnRenamed(
            "rank", "head"
        )
        rank_table = scratch.materialize(
            with_global_rank(rank_pairs_df.select("head", "tail").distinct())
        )
        if (rank_count := rank_table.count()) == prev_rank_count:
            return suffixes_df, scratch.materialize(
                _compute_lcp_lengths(suffixes_df, rank_tables)
            )
        rank_tables.append(rank_table)
        prev_rank_count = rank_count
        suffixes_df = scratch.materialize(
            rank_pairs_df.join(rank_table, ["head", "tail"]).drop("head", "tail")
        )


def with_global_rank(distinct_df: DataFrame) -> DataFrame:
    """Add an order-preserving ``rank`` to distinct rows. Materialize the result before using it."""
    return distinct_df.orderBy(*distinct_df.columns).withColumn(
        "rank", F.monotonically_increasing_id()
    )


def with_preceding_max(rows: DataFrame, **values: Column) -> DataFrame:
    """Add a column for each of ``values`` with its maximum over all rows of lower ``rank``."""

    def preceding_max(name: str, window: Window) -> Column:
        return F.max(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    rows = rows.withColumns({**values, "block": F.shiftright("rank", _BLOCK_BITS)})
    block_max_df = rows.groupBy("block").agg(
        *(F.max(name).alias(name) for name in values)
    )
    prev_blocks_max = F.struct(
        *(preceding_max(name, Window.orderBy("block")).alias(name) for name in values)
    )
    block_window = Window.partitionBy("block").orderBy("rank")
    return (
        rows.join(
            block_max_df.select("block", prev_blocks_max.alias("carried")), "block"
        )
        .withColumns(
            {
                name: F.greatest(preceding_max(name, block_window), f"carried.{name}")
                for name in values
            }
        )
        .drop("block", "carried")
    )


def _compute_lcp_lengths(
    suffixes_df: DataFrame, rank_tables: Sequence[DataFrame]
) -> DataFrame:
    """Compute the LCP length of adjacent suffixes by walking the rank tables in reverse.

    If the heads match at a level, add their length and compare the tails next.
    """
    ranks_df = suffixes_df.select("rank").distinct()
    pairs_df = with_preceding_max(ranks_df, left=F.col("rank")).selectExpr(
        "*", "rank right", "0 shared"
    )
    for level, rank_table in reversed(list(enumerate(rank_tables))):
        for side in ("left", "right"):
            # Give each exhausted suffix a unique, non-matching join key to avoid skew.
            join_key = F.when(F.col(side) >= 0, F.col(side)).otherwise(
                -1 - F.col("rank")
            )
            lookup_df = rank_table.selectExpr(
                f"rank {side}", f"head {side}_head", f"tail {side}_tail"
            )
            pairs_df = pairs_df.withColumn(side, join_key).join(lookup_df, side, "left")
        pairs_df = pairs_df.selectExpr(
            "rank",
            "IF(left_head = right_head, left_tail, left_head) AS left",
            "IF(left_head = right_head, right_tail, right_head) AS right",
            f"shared + IF(left_head = right_head, {1 << level}, 0) AS shared",
        )
    return pairs_df.select("rank", "shared")
