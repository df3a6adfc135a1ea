"""A suffix array over a block of symbols within a single task."""

from __future__ import annotations

import numpy as np


class SuffixIndex:
    """A suffix array of ``symbols``, sorted by the first ``depth`` symbols of each suffix.

    Symbols are integers in [0, 2**31). ``order`` holds the start positions of the sorted suffixes.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols = symbols
        # Prefix doubling: level k ranks each suffix by its first 2**k symbols.
        self._levels = [symbols]
        for level in range(max(depth - 1, 1).bit_length()):
            ranks, step = self._levels[-1], 1 << level
            pairs = ranks.astype(np.int64) << 32
            pairs[:-step] += ranks[step:] + 1
            self.order = np.argsort(pairs)
            pairs = pairs[self.order]
            next_ranks = np.zeros(len(symbols), np.int32)
            next_ranks[self.order[1:]] = np.cumsum(
                pairs[1:] != pairs[:-1], dtype=np.int32
            )
            self._levels.append(next_ranks)

    def shared_length(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct suffixes.

        The last symbol must be a unique sentinel.
        """
        length = np.zeros(len(first), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            length += (ranks[first + length] == ranks[second + length]) << level
        return length

    def occurrences(self, patterns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the half-open range in ``order`` of the suffixes that start with each pattern.

        Patterns are the rows of a padded matrix and must not contain the last symbol. Each range is
        narrowed by one binary search per symbol.
        """
        ranges = np.repeat([[0], [len(self.order)]], len(lengths), axis=1)
        for depth in range(patterns.shape[1]):
            active = np.flatnonzero((lengths > depth) & (ranges[0] < ranges[1]))
            low, high = ranges[:, active]
            for side in (0, 1):
                ranges[side, active] = self._bisect(
                    low, high, depth, patterns[active, depth] + side
                )
        return ranges

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray
    ) -> np.ndarray:
        while (active := low < high).any():
            middle = (low + high) // 2
            pivot = self.symbols.take(
                self.order.take(middle, mode="clip") + depth, mode="clip"
            )
            too_low = active & (pivot < target)
            low = np.where(too_low, middle + 1, low)
            high = np.where(too_low, high, middle)
        return low
