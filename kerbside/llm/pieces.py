"""An array representation of a SentencePiece model, with Viterbi search over its piece lattice.

Only the vocabulary and the text normalizer come from the ``sentencepiece`` package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from kerbside.llm import arrays

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Larger batches contain more duplicate pre-tokens, and each distinct one is processed only once.
_BATCH_BYTES = 32 << 20
_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 1_000_003


class LatticeEdges(NamedTuple):
    """Candidate pieces between nodes, sorted by target depth, target and descending length."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    depth: np.ndarray


class BestPaths(NamedTuple):
    """The score, last piece and token count of the best path to each node."""

    score: np.ndarray
    last: np.ndarray
    tokens: np.ndarray


class Vocabulary:
    """The pieces of a unigram or BPE model. Control, unknown and byte pieces have length zero."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        pieces = [
            (
                ""
                if any(check(i) for check in special_checks)
                else processor.id_to_piece(i)
            )
            for i in ids
        ]
        scores = np.array([processor.get_score(i) for i in ids])

        self._model = model
        self.unknown = processor.unk_id()
        self.byte_ids = np.array([i for i in ids if processor.is_byte(i)], np.int32)
        self.letters = np.array(pieces).view(np.int32).reshape(len(pieces), -1)
        self.lengths = np.array([len(piece) for piece in pieces])
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)
        self.holds_added_space = adds_dummy_prefix & (
            self.letters[:, 0] == ord(SPACE_MARK)
        )

        surfaces = [piece.replace(SPACE_MARK, " ").encode() for piece in pieces]
        surfaces[self.unknown] = processor.decode([self.unknown]).encode()
        for byte, piece in enumerate(self.byte_ids):
            surfaces[piece] = bytes([byte])
        self.surfaces = pa.array(surfaces)

        # Text can be split at a character boundary if no piece contains the byte pair spanning it.
        self._can_cut = np.tile(np.arange(256) >> 6 != 0b10, 256)
        self._can_cut[
            [a << 8 | b for piece in pieces for a, b in pairwise(piece.encode())]
        ] = False

        self.merges = (
            None if _is_unigram(processor) else MergeOrder(pieces, scores, self.unknown)
        )
        if self.merges:
            # BPE scores only rank the pieces, so convert ranks to log-probabilities using Zipf's law.
            ranks = 1 + np.argsort(np.lexsort((-scores, self.lengths == 0)))
            scores = -np.log(ranks * np.sum(1 / ranks)).astype(np.float32).astype(float)
        scores[self.unknown] = scores[self.lengths > 0].min() - _UNKNOWN_PENALTY
        self.scores = scores

    def pre_tokenize(
        self, batches: Iterable[pa.Array]
    ) -> Iterator[tuple[pa.Array, list[tuple[pa.Array, np.ndarray]]]]:
        """Normalize texts and split them at boundaries no piece can span, preserving their encoding.

        Yields each batch's distinct pre-tokens and, for each slice of its texts, a ragged array of
        indices into those pre-tokens.
        """
        processor = SentencePieceProcessor(model_proto=self._model)
        for batch in arrays.iter_text_slices(batches, _BATCH_BYTES):
            pre_tokens, offsets = [], []
            for texts in arrays.iter_text_slices([batch]):
                normalized = [
                    processor.normalize(text).encode() for text in texts.to_pylist()
                ]
                data, text_offsets = arrays.to_ragged_bytes(
                    pa.array(normalized, pa.binary())
                )
                is_boundary = np.zeros(len(data) + 1, bool)
                is_boundary[1:-1] = self._can_cut[
                    data[:-1].astype(np.uint16) << 8 | data[1:]
                ]
                is_boundary[text_offsets] = True
                boundaries = np.flatnonzero(is_boundary)
                pre_tokens.append(
                    arrays.to_binary_array(data, boundaries).view(pa.string())
                )
                offsets.append(np.searchsorted(boundaries, text_offsets))
            distinct, indices = arrays.dictionary_encode(pre_tokens)
            pre_tokens.clear()
            yield distinct, list(zip(indices, offsets, strict=True))

    def tokens_of(self, pieces: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return each piece's token count: one, or one per byte when byte fallback applies."""
        if not len(self.byte_ids):
            return np.ones(len(pieces), np.int64)
        return np.where(pieces == self.unknown, _utf8_lengths(code_points), 1)

    def best_paths(
        self, edges: LatticeEdges, code_points: np.ndarray, follow_merges: bool = True
    ) -> BestPaths:
        """Run Viterbi search by depth. ``code_points`` holds the character ending at each node.

        With ``follow_merges``, a BPE model discards edges that are inconsistent with its merge
        order given the preceding path, leaving exactly one edge per node.

        A span with no split points, such as one character repeated a million times, takes one pass
        per character. It is encoded correctly, but far more slowly than ordinary text.
        """
        size = len(code_points)
        score = np.zeros(size)
        last = np.full(size, self.unknown)
        tokens = np.zeros(size, np.int64)
        for start, end in pairwise(arrays.run_offsets(edges.depth).tolist()):
            source, target, piece = (column[start:end] for column in edges[:3])
            if follow_merges and self.merges:
                allowed = np.flatnonzero(self.merges.allows(last[source], piece))
                source = source[allowed]
                target = target[allowed]
                piece = piece[allowed]
            candidate_scores = score[source] + self.scores[piece]
            score[target] = -np.inf
            np.maximum.at(score, target, candidate_scores)
            best = np.flatnonzero(candidate_scores == score[target])
            best = best[np.diff(target[best], prepend=-1) != 0]
            source = source[best]
            target = target[best]
            piece = piece[best]
            last[target] = piece
            tokens[target] = tokens[source] + self.tokens_of(piece, code_points[target])
        return BestPaths(score, last, tokens)


class MergeOrder:
    """Determines which pieces can be adjacent in a BPE encoding.

    A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the
    encoding of its own text. That holds if no merge across the pair's boundary takes priority
    while the two pieces are built up from their characters.
    """

    def __init__(self, pieces: Sequence[str], scores: np.ndarray, unk_id: int):
        ids = {piece: i for i, piece in enumerate(pieces) if piece}
        piece_scores = {piece: float(scores[i]) for piece, i in ids.items()}
        shape = (len(pieces), max(map(len, pieces)))
        # Per piece and merge step: the next merge's score, and the ids of the first and last parts.
        self._next = np.full(shape, -np.inf, np.float32)
        self._first, self._last = np.full((2, *shape), unk_id, np.int32)
        self._whole = np.arange(len(pieces)) == unk_id
        for piece, i in ids.items():
            for step, (parts, score) in enumerate(_merge_steps(piece, piece_scores)):
                self._next[i, step] = score
                self._first[i, step] = ids.get(parts[0], unk_id)
                self._last[i, step] = ids.get(parts[-1], unk_id)
            self._whole[i] = len(parts) == 1

        merge_scores = {len(pieces) ** 2: -np.inf}
        for piece, score in piece_scores.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merge_scores[
                        ids[piece[:split]] * len(pieces) + ids[piece[split:]]
                    ] = score
        self._pairs, self._pair_scores = map(
            np.array, zip(*sorted(merge_scores.items()), strict=True)
        )
        self._remembered = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece can follow its ``left`` piece, caching recent results."""
        if self._remembered is None:
            self._remembered = np.full(_PAIR_CACHE_SIZE, -1)
        pairs = left * len(self._whole) + right
        entries = self._remembered[pairs % _PAIR_CACHE_SIZE]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            new_entries = new_pairs << 1 | self._stay_apart(
                *np.divmod(new_pairs, len(self._whole))
            )
            self._remembered[new_pairs % _PAIR_CACHE_SIZE] = new_entries
            entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid = self._whole[right]
        active = np.flatnonzero(is_valid)
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_idx = (left[active], left_step[active])
            right_idx = (right[active], right_step[active])
            left_score = self._next[left_idx]
            right_score = self._next[right_idx]
            boundary_pair = (
                self._last[left_idx].astype(np.int64) * len(self._whole)
                + self._first[right_idx]
            )
            pair_idx = np.searchsorted(self._pairs, boundary_pair)
            boundary_score = np.where(
                self._pairs[pair_idx] == boundary_pair,
                self._pair_scores[pair_idx],
                -np.inf,
            )
            # Break ties in favor of the leftmost merge.
            is_valid[active] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_step[active] += left_score >= right_score
            right_step[active] += left_score < right_score
            active = active[
                is_valid[active] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_valid


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a local model. It is serialized with the tasks, so executors do not need the file."""
    return _parse_vocabulary(Path(model_file).read_bytes())


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of ``strings`` as a ragged array."""
    text = arrays.to_ragged_bytes(strings)[0].tobytes().decode()
    offsets = arrays.lengths_to_offsets(pc.utf8_length(strings).to_numpy())
    return np.frombuffer(text.encode("utf-32-le"), "<i4"), offsets


def _utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return 1 + (code_points >= 0x80) + (code_points >= 0x800) + (code_points >= 0x10000)


@lru_cache(maxsize=4)
def _parse_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    # sentencepiece does not expose the model type, but only unigram models support n-best encoding.
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _merge_steps(
    piece: str, scores: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield the parts of ``piece`` and the next merge's score at each BPE merge step."""
    parts = list(piece)
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        best_score = max(pair_scores, default=-np.inf)
        yield parts, best_score
        if best_score == -np.inf:
            return
        idx = pair_scores.index(best_score)
        parts = [*parts[:idx], parts[idx] + parts[idx + 1], *parts[idx + 2 :]]
