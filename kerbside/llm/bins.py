"""Best-fit decreasing bin packing within a single task, and a lower bound for evaluating it."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin ID and its offset within that bin.

    Items are assigned in decreasing order of length, each to the fullest bin it fits in.
    """
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size = defaultdict(list)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit_index = bisect_left(free_sizes, length)
        if best_fit_index == len(free_sizes):
            free_size = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[best_fit_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_index]
        bin_ids[item], offsets[item] = bin_id, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual-feasible function transforms item sizes so that any feasible bin stays feasible, which
    makes the transformed total a lower bound. Two families are composed over all their parameters.
    The first drops items below a threshold and rounds items too large to share a bin with the
    remaining ones up to full capacity. The second rounds sizes to ``k`` steps.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange((capacity + 1) // 2 + 1)
    large_item_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(weights: np.ndarray) -> int:
        prefix_sums = np.concatenate(([0], np.cumsum(weights * counts)))
        medium_item_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        return int(np.max(large_item_counts - (-medium_item_totals // weights[-1])))

    def round_sizes(k: int) -> np.ndarray:
        steps, remainder = np.divmod((k + 1) * sizes, capacity)
        return np.where(remainder == 0, k * sizes, steps * capacity)

    return max(
        map(compute_bound, [sizes, *map(round_sizes, range(1, _ROUNDING_STEPS + 1))])
    )
