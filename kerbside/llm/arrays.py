"""Ragged NumPy and Arrow arrays, for the work inside tasks.

A ragged array is flat ``values`` with ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough for the working arrays of a slice to stay in the processor's cache.
SLICE_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_row(bounds: np.ndarray) -> np.ndarray:
    """The place of each value in its row."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs over which none of the ``keys`` changes."""
    edge = np.ones(len(keys[0]) + 1, bool)
    edge[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(edge)


def iter_row_slices(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """The first and end row of slices that hold about ``size`` values, and whole rows only."""
    return pairwise(run_offsets(bounds[:-1] // size).tolist())


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Equally long arrays as one Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Ragged bytes as an Arrow column, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_ragged_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow column of strings or bytes without nulls, as ragged bytes."""
    _, offsets, data = strings.buffers()
    width = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, width)[strings.offset :][: len(strings) + 1].astype(
        np.int64
    )
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def iter_text_slices(
    batches: Iterable[pa.Array], size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The texts in slices of about ``size`` bytes, with null as the empty text."""
    for batch in batches:
        texts = batch.fill_null("") if batch.null_count else batch
        for first, end in iter_row_slices(
            lengths_to_offsets(pc.binary_length(texts).to_numpy()), size
        ):
            yield texts[first:end]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space, as a ragged array with a row per text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.values
    bounds = parts.offsets.to_numpy()
    filled = pc.binary_length(words).to_numpy() > 0
    if filled.all():
        return words, bounds.astype(np.int64)
    return words.filter(filled), bounds - np.searchsorted(
        np.flatnonzero(~filled), bounds
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, which is the same in every task."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[coded.indices.to_numpy()]


def combine_hashes(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Fold ``more`` into ``hashes``; the order matters."""
    return (hashes ^ (hashes >> 29)) * _GOLDEN_RATIO + more.view(np.uint64)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` values from each place on; the last places have fewer."""
    grams = hashes.copy()
    for ahead in range(1, min(length, len(hashes))):
        grams[:-ahead] = combine_hashes(grams[:-ahead], hashes[ahead:])
    return grams


def dictionary_encode(parts: list[pa.Array]) -> tuple[pa.Array, list[pa.Array]]:
    """The distinct values of all ``parts``, and each part as numbers into them."""
    coded = pa.chunked_array(parts).dictionary_encode()
    if not len(coded):
        return parts[0], [pa.array([], pa.int32()) for _ in parts]
    numbers = pa.chunked_array(
        [chunk.indices for chunk in coded.chunks]
    ).combine_chunks()
    edges = pairwise(lengths_to_offsets([len(part) for part in parts]).tolist())
    return coded.chunks[-1].dictionary, [numbers[first:end] for first, end in edges]


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row, 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def gather_and_concat_lists(
    lists: pa.Array, numbers: pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """For each row of the ragged ``numbers``, the ``lists`` that it names laid end to end."""
    taken = lists.take(numbers)
    return to_list_array(taken.values, taken.offsets.to_numpy()[bounds])
