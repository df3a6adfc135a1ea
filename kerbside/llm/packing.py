"""Bin packing of pieces into as few training sequences as possible, with a provable lower bound.

Pieces are hashed into partitions of a fixed target size, and each is packed with best-fit
decreasing. A partition that meets its lower bound is optimal and is left unchanged. The others are
paired and exchange pieces: one takes the full sequences from both, which makes it optimal, and the
other repacks the remaining pieces. Packing uses only the lengths, never the token ids.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.bins import best_fit_decreasing, bin_count_lower_bound
from kerbside.llm.corpus import unwrap_rows, workspace
from kerbside.sources.storage import materialize
from kerbside.sources.tables import union_by_name

_PLACEMENT_SCHEMA = (
    "slot long, length long, part long, bin long, offset long, bins long, bound long"
)
# Partitions are paired within pools of roughly this size, so no single task processes them all.
_POOL_SIZE = 1024


def pack_sequences(
    pieces_df: DataFrame,
    capacity: int = 2048,
    partition_size: int = 20_000,
    repack_rounds: int = 4,
) -> DataFrame:
    """Assign each row of ``pieces_df`` a ``sequence_id`` and a contiguous ``offset`` within it.

    Each ``length`` must be at most ``capacity``; null is treated as 0. Every row is placed,
    including duplicates. ``partition_bins`` is the number of sequences used by the row's partition,
    and ``partition_bound`` is a lower bound for any packing of that partition's pieces.

    A task initially holds ``partition_size`` lengths, which can at most double in each of the
    ``repack_rounds``. Repacking never increases the sequence count. Pieces of equal length are
    placed in input order.
    """
    length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    length_error = F.raise_error(
        F.lit(f"A piece's length must be from 0 to {capacity}")
    )
    indexed_df = pieces_df.select(
        F.monotonically_increasing_id().alias("slot"),
        F.when(length.between(0, capacity), length)
        .otherwise(length_error)
        .alias("length"),
        F.struct("*").alias("row"),
    )
    with workspace(pieces_df.sparkSession, "packing") as scratch:
        rows_df = materialize(indexed_df, "pieces")
        num_partitions = rows_df.count() // partition_size + 1
        partition_id = F.pmod(F.xxhash64("slot"), F.lit(num_partitions)).alias("part")
        by_partition = rows_df.select("slot", "length", partition_id).groupBy("part")
        placements_df = scratch.materialize(
            by_partition.applyInPandas(
                lambda pdf: _with_bin_count_and_bound(
                    _assign_bins(pdf, capacity), capacity
                ),
                _PLACEMENT_SCHEMA,
            )
        )
        for round_idx in range(repack_rounds):
            pairs_df = scratch.materialize(
                _pair_suboptimal_partitions(
                    placements_df, (num_partitions >> round_idx) // _POOL_SIZE + 1
                )
            )
            if pairs_df.isEmpty():
                break
            by_pair = placements_df.join(pairs_df, "part").groupBy("pair")
            repacked_df = by_pair.applyInPandas(
                lambda pdf: _repack_underfilled_bins(pdf, capacity), _PLACEMENT_SCHEMA
            )
            placements_df = scratch.materialize(
                union_by_name(
                    [placements_df.join(pairs_df, "part", "anti"), repacked_df]
                )
            )
        placements_df = materialize(placements_df.drop("length"), "packing")
    return unwrap_rows(
        rows_df.join(placements_df, "slot"),
        sequence_id=F.shiftleft("part", 32) + F.col("bin"),
        offset=F.col("offset"),
        partition_bins=F.col("bins"),
        partition_bound=F.col("bound"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _pair_suboptimal_partitions(placements_df: DataFrame, num_pools: int) -> DataFrame:
    """Pair partitions above their lower bound; return each paired ``part`` and its ``pair`` id."""
    pool_window = Window.partitionBy("pool").orderBy("part")
    pair_window = Window.partitionBy("pool", "couple")
    return (
        placements_df.where("bins > bound")
        .select("part", F.pmod(F.xxhash64("part"), F.lit(num_pools)).alias("pool"))
        .distinct()
        .withColumn("couple", F.ceil(F.row_number().over(pool_window) / 2))
        .withColumns(
            {
                "pair": F.min("part").over(pair_window),
                "size": F.count("*").over(pair_window),
            }
        )
        .where("size = 2")
        .select("part", "pair")
    )


def _repack_underfilled_bins(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pieces = pieces.drop(columns="pair").assign(
        bin=pieces.groupby(["part", "bin"]).ngroup()
    )
    is_full = pieces.groupby("bin")["length"].transform("sum") == capacity
    full = pieces[is_full].assign(part=pieces["part"].max())
    underfilled = pieces[~is_full].assign(part=pieces["part"].min())
    underfilled = min(
        _assign_bins(underfilled, capacity),
        underfilled,
        key=lambda packing: packing["bin"].nunique(),
    )
    return pd.concat(
        [
            _with_bin_count_and_bound(full, capacity),
            _with_bin_count_and_bound(underfilled, capacity),
        ]
    )


def _assign_bins(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    # Row order is not guaranteed, so sort to keep the packing deterministic across task retries.
    pieces = pieces.sort_values("slot")
    bins, offsets = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return pieces.assign(bin=bins, offset=offsets)


def _with_bin_count_and_bound(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    lower_bound = bin_count_lower_bound(pieces["length"].to_numpy(), capacity)
    return pieces.assign(bins=pieces["bin"].nunique(), bound=lower_bound)
