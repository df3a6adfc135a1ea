"""Relative Lempel-Ziv parsing of word sequences against the preceding text in their block."""

from __future__ import annotations

import numpy as np

from kerbside.llm.arrays import concat_ranges
from kerbside.llm.suffixes import SuffixIndex


class ReferenceBlock:
    """Concatenated sequences of word ids, indexed by a suffix array."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        count = len(offsets) - 1
        self.starts = offsets[:-1] + np.arange(count)
        self.stops = offsets[1:] + np.arange(count)
        # Terminate each sequence with a unique sentinel so matches cannot cross its boundary.
        symbols = np.insert(words + count, offsets[1:], np.arange(count))
        self._index = SuffixIndex(symbols, int(np.diff(offsets).max()))
        order = self._index.order
        self._neighbours = [
            _previous_smaller_values(order),
            _previous_smaller_values(order[::-1]),
        ]

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest previous factor (LPF) at each position.

        The best match is the nearest suffix array entry, on either side, that starts earlier.
        """
        longest = np.zeros(len(positions), np.int64)
        for neighbours in self._neighbours:
            valid = np.flatnonzero(neighbours[positions] >= 0)
            lcp = self._index.shared_length(
                positions[valid], neighbours[positions[valid]]
            )
            longest[valid] = np.maximum(longest[valid], lcp)
        return longest

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each greedy factor, in order. Unseen words have length 0."""
        starts, lengths = [], []
        positions, stops = self.starts, self.stops
        while len(positions):
            starts.append(positions)
            lengths.append(self.longest_match(positions))
            positions = positions + np.maximum(lengths[-1], 1)
            positions, stops = positions[positions < stops], stops[positions < stops]
        starts = np.concatenate(starts)
        lengths = np.concatenate(lengths)
        order = np.argsort(starts)
        return starts[order], lengths[order]

    def repeats(self, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sequence, offset and length of spans covering all ``min_length``-word repeats.

        Factors of at least that length qualify directly. A greedy parse can also split a repeat
        across two factors, but never three, since a factor starting inside it extends at least to
        its end. Only positions where a repeat could span two adjacent factors need another lookup.
        """
        starts, lengths = self.factors()
        stops = starts + lengths
        first = np.maximum(starts[:-1], stops[:-1] - min_length) + 1
        last = np.minimum(stops[:-1] - 1, stops[1:] - min_length)
        can_span = (stops[:-1] == starts[1:]) & (first <= last)
        candidate_starts = concat_ranges(first[can_span], (last - first + 1)[can_span])

        starts = np.concatenate((starts, candidate_starts))
        lengths = np.concatenate((lengths, self.longest_match(candidate_starts)))
        starts = starts[lengths >= min_length]
        lengths = lengths[lengths >= min_length]
        sequences = np.searchsorted(self.stops, starts)
        return sequences, starts - self.starts[sequences], lengths


def _previous_smaller_values(order: np.ndarray) -> np.ndarray:
    """Return the nearest preceding smaller value for each value of a permutation, or -1 if none."""
    values = np.concatenate(([-1], order)).astype(np.int32)
    # Sparse table: level k holds the minimum of the 2**k values ending at each position.
    minima = [values]
    for level in range(len(order).bit_length() - 1):
        prev, step = minima[-1], 1 << level
        minima.append(
            np.concatenate((prev[:step], np.minimum(prev[step:], prev[:-step])))
        )
    position = np.arange(len(order))
    for level, minimum in reversed(list(enumerate(minima))):
        position -= (minimum[position] > values[1:]) << level
    nearest = np.empty(len(order), np.int32)
    nearest[order] = values[position]
    return nearest
