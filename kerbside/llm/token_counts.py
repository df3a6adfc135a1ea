"""Count tokens without materializing them, using dynamic programming over a trie.

The best path through a prefix does not depend on what follows it. Each task therefore inserts a
batch's distinct pre-tokens into a trie and computes the forward score once per node, regardless of
how many pre-tokens share it. A text's token count is the sum of the counts at its pre-tokens'
terminal nodes. No shuffle is required.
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

_CODE_POINT_BITS = 21
_TOKEN_STATS_DTYPE = np.dtype(
    [("n_tokens", "i8"), ("n_unigram_tokens", "i8"), ("unigram_score", "f8")]
)


def count_tokens(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of token statistics per text. All fields are 0 for null or empty text.

    ``n_unigram_tokens`` and ``unigram_score`` are the length and log-probability of the most likely
    segmentation. ``n_tokens`` is the length of the model's own encoding. For a unigram model the
    two counts are equal. For a BPE model, ranks are converted to probabilities using Zipf's law,
    and ``n_tokens`` comes from the same forward pass restricted to the edges the model allows.
    """
    return_type = "n_tokens long, n_unigram_tokens long, unigram_score double"
    return make_batch_udf(partial(_count_batch_tokens, vocabulary), return_type)(
        F.make_valid_utf8(text)
    )


class Trie:
    """A trie over a ragged array of code points, numbered in level order. Node 0 is the root."""

    def __init__(self, code_points: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        self.terminals = np.zeros(len(lengths), np.int64)
        levels = [np.array([-1])]
        num_nodes = 1
        active_rows = np.arange(len(lengths))
        for depth in range(lengths.max(initial=0)):
            active_rows = active_rows[lengths[active_rows] > depth]
            edge_keys = (
                self.terminals[active_rows] << _CODE_POINT_BITS
                | code_points[offsets[active_rows] + depth]
            )
            unique_keys, key_indices = np.unique(edge_keys, return_inverse=True)
            self.terminals[active_rows] = num_nodes + key_indices
            levels.append(unique_keys)
            num_nodes += len(unique_keys)
        self._steps = np.concatenate(levels)
        self.parents, self.letters = np.divmod(self._steps, 1 << _CODE_POINT_BITS)
        self.depths = np.repeat(
            np.arange(len(levels)), [len(level) for level in levels]
        )

    def children(self, nodes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding code point, or 0 if there is none."""
        edge_keys = nodes << _CODE_POINT_BITS | code_points
        positions = np.searchsorted(self._steps, edge_keys)
        return np.where(
            self._steps.take(positions, mode="clip") == edge_keys, positions, 0
        )


def _count_batch_tokens(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    valid_mask = np.arange(vocabulary.letters.shape[1]) < vocabulary.lengths[:, None]
    reversed_code_points = vocabulary.letters[:, ::-1][valid_mask[:, ::-1]]
    reverse_trie = Trie(
        reversed_code_points, arrays.lengths_to_offsets(vocabulary.lengths)
    )
    for pre_tokens, slices in vocabulary.pre_tokenize(batches):
        chunk_stats = [
            _compute_pre_token_stats(vocabulary, reverse_trie, chunk)
            for chunk in arrays.iter_text_slices([pre_tokens])
        ]
        pre_token_stats = np.concatenate(
            [np.zeros(0, _TOKEN_STATS_DTYPE), *chunk_stats]
        )
        for indices, offsets in slices:
            stats = pre_token_stats.take(indices.to_numpy())
            yield arrays.to_struct_array(
                **{
                    name: arrays.row_sums(stats[name], offsets)
                    for name in _TOKEN_STATS_DTYPE.names
                }
            )


def _compute_pre_token_stats(
    vocabulary: Vocabulary, reverse_trie: Trie, pre_tokens: pa.Array
) -> np.ndarray:
    """Return the token counts and score at each pre-token's terminal node."""
    trie = Trie(*to_code_points(pre_tokens))
    edges = _build_lattice_edges(vocabulary, reverse_trie, trie)
    unigram_paths = vocabulary.best_paths(edges, trie.letters, follow_merges=False)
    model_paths = (
        vocabulary.best_paths(edges, trie.letters)
        if vocabulary.merges
        else unigram_paths
    )
    node_stats = (model_paths.tokens, unigram_paths.tokens, unigram_paths.score)
    return np.rec.fromarrays(
        [values[trie.terminals] for values in node_stats], _TOKEN_STATS_DTYPE
    )


def _build_lattice_edges(
    vocabulary: Vocabulary, reverse_trie: Trie, trie: Trie
) -> LatticeEdges:
    """Find the pieces ending at each node by matching its path to the root in ``reverse_trie``."""
    piece_by_node = np.full(len(reverse_trie.depths), vocabulary.unknown)
    piece_by_node[reverse_trie.terminals[vocabulary.lengths > 0]] = np.flatnonzero(
        vocabulary.lengths
    )

    source = target = np.arange(1, len(trie.depths))
    state, edge_groups = np.zeros_like(target), []
    while len(target):
        state = reverse_trie.children(state, trie.letters[source])
        source = trie.parents[source]
        # A single character always forms an edge, falling back to the unknown piece.
        is_edge = (piece_by_node[state] != vocabulary.unknown) | (not edge_groups)
        edge_groups.append(
            np.stack((source[is_edge], target[is_edge], piece_by_node[state[is_edge]]))
        )
        is_active = (state > 0) & (source > 0)
        source = source[is_active]
        target = target[is_active]
        state = state[is_active]
    edges = np.hstack(edge_groups[::-1])
    source, target, piece = edges.take(np.argsort(edges[1], kind="stable"), axis=1)
    return LatticeEdges(source, target, piece, trie.depths[target])
