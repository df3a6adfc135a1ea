"""Hamming distance search over 64-bit fingerprints, using a hierarchical index in Gray code order.

Adjacent fingerprints in Gray order share most of their bits. Each index node covers a range of that
order and stores the bits common to all its fingerprints, so a search counts mismatches on those
bits once and prunes the whole range when the distance exceeds the threshold.

A single ordering would have to be searched across its whole range. Instead, the bits are split into
fields, with one ordering per combination of leading *key* fields. Two similar fingerprints share
the full key in at least one ordering, where they sort close together. Spark sorts the orderings and
splits them into fixed-size pages. Nodes within a page are searched by one task, and nodes above the
pages by joins. Regardless of key skew, a task holds two pages and distant pages are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm import arrays
from kerbside.sources.storage import Scratch
from kerbside.sources.tables import union_by_name

_FAN_OUT = 4
# Larger distances match unrelated texts and make the number of orderings grow combinatorially.
_MAX_HAMMING_DISTANCE = 16

_KEY = ["key_bits", "key"]
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def link_similar_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    scratch: Scratch,
    key_fields: int | None = None,
    page_size: int = 1024,
) -> DataFrame:
    """Return edges (``source``, ``target``) linking each distinct ``fingerprint`` to its component.

    Two fingerprints are connected if and only if there is a path between them whose steps each
    differ by at most ``max_distance`` bits. Tasks reduce their matches to one edge per fingerprint,
    so a dense component never emits all its pairs. By default, ``key_fields`` is just large enough
    for a page to hold several average-sized key groups, which keeps the cost near linear. Neither
    ``key_fields`` nor ``page_size`` affects the resulting components.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {_MAX_HAMMING_DISTANCE} bits")
    if key_fields is None:
        num_key_bits = (fingerprints_df.count() * _FAN_OUT // page_size).bit_length()
        key_fields = max(
            math.ceil(max_distance * num_key_bits / (64 - num_key_bits)), 1
        )
    pages_df = scratch.materialize(
        _sort_by_gray_rank(fingerprints_df, max_distance + key_fields, key_fields)
        .mapInArrow(
            partial(_build_pages, size=page_size),
            "key_bits long, ones long, zeros long, members array<long>",
        )
        .withColumn("page", F.monotonically_increasing_id())
    )
    same_page_df = pages_df.selectExpr("key_bits", "members AS queries", "members")
    cross_page_df = (
        find_candidate_page_pairs(pages_df, max_distance, scratch)
        .join(pages_df.selectExpr("page AS other", "members AS queries"), "other")
        .join(pages_df, "page")
        .select(same_page_df.columns)
    )
    search = partial(_find_edges, max_distance=max_distance)
    return (
        union_by_name([same_page_df, cross_page_df])
        .mapInArrow(search, "source long, target long")
        .distinct()
    )


def find_candidate_page_pairs(
    pages_df: DataFrame, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Return page pairs (``page`` < ``other``) that share a key and could contain a match.

    ``ones`` and ``zeros`` are masks of the bits common to all of a page's ``members``. Each key's
    pages form the leaves of a tree, which is self-joined level by level from the root. Only
    children of node pairs within ``max_distance`` are compared, so the cost scales with the number
    of pairs found rather than quadratically with the number of pages.
    """
    leaves_df = scratch.materialize(_build_leaf_nodes(pages_df))
    max_leaf_index = leaves_df.agg(F.max("node")).first()[0] or 0
    widths = [1]
    while widths[0] * _FAN_OUT <= max_leaf_index:
        widths.insert(0, widths[0] * _FAN_OUT)

    min_distance_sql = "bit_count(one.ones & two.zeros | one.zeros & two.ones)"
    pairs_df = leaves_df.filter("node = 0").selectExpr(*_KEY, "node", "node AS partner")
    for width in widths:
        parents_df = _build_parent_nodes(leaves_df, width)
        pairs_df = scratch.materialize(
            pairs_df.join(parents_df, [*_KEY, "node"])
            .join(parents_df.toDF(*_KEY, "partner", "others"), [*_KEY, "partner"])
            .withColumn("one", F.explode("children"))
            .withColumn("two", F.explode("others"))
            .filter(f"one.id <= two.id AND {min_distance_sql} <= {max_distance}")
            .selectExpr(
                *_KEY,
                "one.id node",
                "two.id partner",
                "one.page page",
                "two.page other",
            )
        )
    return pairs_df.filter("page < other").select("page", "other")


class PageIndex:
    """A tree over Gray-ordered fingerprints. Each node stores only bits its ancestors don't cover."""

    def __init__(self, members: np.ndarray):
        ones, zeros = members, ~members
        self._levels = []
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), _FAN_OUT)
            parent_bits = [
                np.bitwise_and.reduceat(bits, group_starts) for bits in (ones, zeros)
            ]
            parent_masks = np.repeat(parent_bits[0] | parent_bits[1], _FAN_OUT)[
                : len(ones)
            ]
            self._levels.insert(0, ((ones | zeros) & ~parent_masks, ones))
            ones, zeros = parent_bits
        self._levels.insert(0, (ones | zeros, ones))

    def search(
        self, queries: np.ndarray, max_distance: int, key_bits: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of query-member pairs within ``max_distance`` and equal on ``key_bits``."""
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        distance = np.zeros(len(queries), np.uint8)
        for masks, patterns in self._levels:
            child_counts = np.minimum(len(masks) - node_idx * _FAN_OUT, _FAN_OUT)
            query_idx = np.repeat(query_idx, child_counts)
            node_idx = arrays.concat_ranges(node_idx * _FAN_OUT, child_counts)
            diff_bits = (queries[query_idx] ^ patterns[node_idx]) & masks[node_idx]
            distance = np.repeat(distance, child_counts) + np.bitwise_count(diff_bits)
            is_match = (distance <= max_distance) & (diff_bits & key_bits == 0)
            query_idx = query_idx[is_match]
            node_idx = node_idx[is_match]
            distance = distance[is_match]
        return query_idx, node_idx


def _sort_by_gray_rank(
    fingerprints_df: DataFrame, num_fields: int, key_fields: int
) -> DataFrame:
    """Replicate each fingerprint per ``key_bits`` mask and sort by Gray rank, key fields first."""
    spans = [
        range(64 * field // num_fields, 64 * (field + 1) // num_fields)
        for field in range(num_fields)
    ]

    def permute_bits(key_spans: tuple[range, ...]) -> Column:
        shifted_fields, bit_offset = [], 0
        for span in (*(span for span in spans if span not in key_spans), *key_spans):
            bits = F.shiftrightunsigned(
                F.col("fingerprint").bitwiseAND(_mask(span)), span.start
            )
            shifted_fields.append(F.shiftleft(bits, bit_offset))
            bit_offset += len(span)
        permuted = reduce(lambda acc, field: acc.bitwiseOR(field), shifted_fields)
        return F.struct(_mask(*key_spans).alias("key_bits"), permuted.alias("rank"))

    permutations = F.array(*map(permute_bits, combinations(spans, key_fields)))
    ranked_df = fingerprints_df.select("fingerprint", F.inline(permutations))
    # Convert each Gray code to its rank with a prefix XOR from the most significant bit.
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked_df.orderBy("key_bits", F.col("rank") < 0, "rank").drop("rank")


def _mask(*spans: range) -> Column:
    bits = sum(1 << bit for span in spans for bit in span)
    return F.lit(np.uint64(bits).view(np.int64).item()).cast("long")


def _build_pages(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_bits, members = (
            batch["key_bits"].to_numpy(),
            batch["fingerprint"].to_numpy(),
        )
        page_starts = np.flatnonzero(
            arrays.positions_in_row(arrays.run_offsets(key_bits)) % size == 0
        )
        ones, zeros = (
            np.bitwise_and.reduceat(bits, page_starts) for bits in (members, ~members)
        )
        pages = arrays.to_list_array(members, np.append(page_starts, len(members)))
        yield pa.record_batch(
            {
                "key_bits": key_bits[page_starts],
                "ones": ones,
                "zeros": zeros,
                "members": pages,
            }
        )


def _build_leaf_nodes(pages_df: DataFrame) -> DataFrame:
    """Return the pages of each multi-page key, with their index within the key as ``node``."""
    keys_sql = "array_distinct(array(members[0] & key_bits, element_at(members, -1) & key_bits))"
    boundary_keys_df = pages_df.selectExpr(
        "key_bits", f"explode({keys_sql}) AS key", "page", "ones", "zeros"
    )
    boundary_keys_df = boundary_keys_df.withColumn(
        "part", F.shiftright("page", _ROW_BITS)
    )
    # A key's page ids are consecutive within a partition, so windows need only one row per partition.
    key_window = Window.partitionBy(*_KEY)
    page_offset = F.sum("pages").over(key_window.orderBy("part")) - F.col("pages")
    page_ranges_df = (
        boundary_keys_df.groupBy(*_KEY, "part")
        .agg(F.min("page").alias("first"), F.count("*").alias("pages"))
        .withColumns({"before": page_offset, "total": F.sum("pages").over(key_window)})
        .filter("total > 1")
    )
    return boundary_keys_df.join(page_ranges_df, [*_KEY, "part"]).selectExpr(
        *_KEY, "before + page - first AS node", "page", "ones", "zeros"
    )


def _build_parent_nodes(leaves_df: DataFrame, width: int) -> DataFrame:
    """Return each parent ``node`` with its ``children``, each of which covers ``width`` pages."""
    agg_exprs = [
        "min(page) AS page",
        "bit_and(ones) AS ones",
        "bit_and(zeros) AS zeros",
    ]
    return (
        leaves_df.groupBy(*_KEY, F.expr(f"node DIV {width} AS id"))
        .agg(*map(F.expr, agg_exprs))
        .groupBy(*_KEY, F.expr(f"id DIV {_FAN_OUT} AS node"))
        .agg(F.collect_list(F.struct("id", "page", "ones", "zeros")).alias("children"))
    )


def _find_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_masks = batch["key_bits"].to_numpy().view(np.uint64)
        for key_bits, *page_pair in zip(
            key_masks, batch["queries"], batch["members"], strict=True
        ):
            queries, members = (
                page.values.to_numpy().view(np.uint64) for page in page_pair
            )
            query_idx, member_idx = PageIndex(members).search(
                queries, max_distance, key_bits
            )
            nodes, node_idx = np.unique(
                np.concatenate((queries, members)), return_inverse=True
            )
            nodes = nodes.view(np.int64)
            roots = nodes[
                _label_components(
                    len(nodes), node_idx[query_idx], node_idx[len(queries) + member_idx]
                )
            ]
            if (is_non_root := roots != nodes).any():
                yield pa.record_batch(
                    {"source": nodes[is_non_root], "target": roots[is_non_root]}
                )


def _label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := sources != targets).any():
        sources = sources[is_unmerged]
        targets = targets[is_unmerged]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        sources, targets = roots[sources], roots[targets]
    return roots
