"""SentencePiece encoding (using suffix array matching) and decoding.

Each task concatenates the distinct pre-tokens in a batch and indexes them with a suffix array. A
binary search for each vocabulary piece then finds all its occurrences at once. These lattice edges
are sorted by position and relaxed: by score for a unigram model, or by merge order for a BPE model.
No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.llm import arrays
from kerbside.llm.corpus import make_batch_udf
from kerbside.llm.pieces import LatticeEdges, Vocabulary, to_code_points
from kerbside.llm.suffixes import SuffixIndex

_INDEX_BYTES = 512 << 10
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a full text as token ids, matching the output of the ``sentencepiece`` package.

    Null or empty text yields no ids. An out-of-vocabulary character falls back to its bytes, or to
    one unknown id if the model has no byte pieces. User-defined symbols are treated as regular
    pieces.
    """
    return make_batch_udf(partial(_encode_batches, vocabulary), "array<int>")(
        F.make_valid_utf8(text)
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. A null or empty array yields an empty string.

    Control ids are skipped, null or out-of-range ids are treated as unknown, and each byte that is
    not part of a valid UTF-8 character is replaced with U+FFFD.
    """
    return make_batch_udf(
        lambda lists: map(partial(_decode_ids, vocabulary), lists), "string"
    )(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode in one pass, returning a struct of token ``ids`` and ``decoded`` text."""

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(vocabulary, batches):
            yield arrays.to_struct_array(ids=ids, decoded=_decode_ids(vocabulary, ids))

    return make_batch_udf(encode_and_decode, "ids array<int>, decoded string")(
        F.make_valid_utf8(text)
    )


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for distinct_pre_tokens, slices in vocabulary.pre_tokenize(batches):
        chunks = map(
            partial(_segment_pre_tokens, vocabulary),
            arrays.iter_text_slices([distinct_pre_tokens], _INDEX_BYTES),
        )
        ids = pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
        for pre_token_indices, offsets in slices:
            yield arrays.gather_and_concat_lists(ids, pre_token_indices, offsets)


def _segment_pre_tokens(vocabulary: Vocabulary, pre_tokens: pa.Array) -> pa.Array:
    """Return each pre-token's ids. Lattice node ``i`` precedes symbol ``i`` of the joined text."""
    code_points, offsets = to_code_points(pre_tokens)
    symbols = np.insert(code_points + 1, offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    depths = arrays.positions_in_row(offsets)
    prev_code_points = np.roll(symbols, 1) - 1
    paths = vocabulary.best_paths(
        _build_lattice_edges(vocabulary, symbols, depths), prev_code_points
    )

    on_path = np.zeros(len(symbols), bool)
    nodes = end_nodes = offsets[1:] - 1
    while len(nodes):
        on_path[nodes] = True
        nodes = nodes - np.maximum(vocabulary.lengths[paths.last[nodes]], 1)
        nodes = nodes[depths[nodes] > 0]
    piece_ids = paths.last[on_path]
    code_points = prev_code_points[on_path]

    ids = np.repeat(piece_ids, vocabulary.tokens_of(piece_ids, code_points)).astype(
        np.int32
    )
    if len(vocabulary.byte_ids):
        unknown_bytes = "".join(
            map(chr, code_points[piece_ids == vocabulary.unknown])
        ).encode()
        ids[ids == vocabulary.unknown] = vocabulary.byte_ids[
            np.frombuffer(unknown_bytes, np.uint8)
        ]
    return arrays.to_list_array(ids, arrays.lengths_to_offsets(paths.tokens[end_nodes]))


def _build_lattice_edges(
    vocabulary: Vocabulary, symbols: np.ndarray, depths: np.ndarray
) -> LatticeEdges:
    """Build an edge per piece occurrence, plus an unknown edge per out-of-vocabulary character."""
    max_piece_length = vocabulary.letters.shape[1]
    index = SuffixIndex(symbols, max_piece_length)
    known_ids = np.flatnonzero(vocabulary.lengths)
    starts, ends = index.occurrences(
        vocabulary.letters[known_ids] + 1, vocabulary.lengths[known_ids]
    )
    sources = index.order[arrays.concat_ranges(starts, ends - starts)]
    piece_ids = np.repeat(known_ids, ends - starts)

    is_unknown = symbols > 0
    is_unknown[sources[vocabulary.lengths[piece_ids] == 1]] = False
    sources = np.concatenate((sources, np.flatnonzero(is_unknown)))
    piece_ids = np.concatenate(
        (piece_ids, np.full(is_unknown.sum(), vocabulary.unknown))
    )

    targets = sources + np.maximum(vocabulary.lengths, 1)[piece_ids]
    order = np.argsort(
        (depths[targets] * len(symbols) + targets) * max_piece_length
        + sources
        - targets
    )
    targets = targets[order]
    return LatticeEdges(sources[order], targets, piece_ids[order], depths[targets])


def _decode_ids(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown
    )
    data, token_offsets = arrays.to_ragged_bytes(vocabulary.surfaces.take(ids))
    text_offsets = token_offsets[
        arrays.lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    ]
    # Strip the prefix space added during encoding, which is in each text's first non-empty piece.
    starts = text_offsets[:-1].copy()
    is_non_empty = np.diff(text_offsets) > 0
    leading_ids = ids[token_offsets.searchsorted(starts[is_non_empty], "right") - 1]
    starts[is_non_empty] += vocabulary.holds_added_space[leading_ids]
    texts = (
        data[start:stop].tobytes()
        for start, stop in zip(starts, text_offsets[1:], strict=True)
    )
    return pa.array(map(_decode_utf8, texts), pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
