"""Locality-sensitive hashing for edit distance: Order MinHash (Marçais et al., 2019).

Standard MinHash treats a text as a set. Order MinHash tags each k-mer with its occurrence index to
capture repetition, and each signature component hashes several minimal k-mers in text order to
capture reordered passages.

The tagged k-mers are hashed onto a ring and sorted once. Each component reads the ring from a
different starting point, which gives it its own k-mer ordering without another pass over the text.
A signature is a single column expression, so it requires no shuffle or Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.llm.corpus import WORD_PATTERN, count_below, let

# Each k-mer is packed into one long: its hash in the high bits and its position in the low bits.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def signature(
    text: Column | str,
    kmer_length: int = 5,
    tuple_size: int = 2,
    parts: int = 64,
    unit: str = WORD_PATTERN,
) -> Column:
    """Return an array of ``parts`` hashes, each of ``tuple_size`` minimal k-mers in text order.

    The text is tokenized with the regex ``unit``: words by default, or characters with ``(?s).``.
    One k-mer ends at each token, so the first few are shorter than ``kmer_length`` and even a
    single-word text has its own signature. Null texts and texts with no tokens return all zeros.
    """
    tokens = F.regexp_extract_all(text, F.lit(unit), 0)

    def build_signature(kmers: Column) -> Column:
        ring = F.sort_array(let(F.sort_array(kmers), _rehash_with_occurrence_index))
        hashes = let(ring, lambda ring: _tuple_hashes(kmers, ring, tuple_size, parts))
        return F.when(F.size(kmers) > 0, hashes).otherwise(
            F.array_repeat(F.lit(0), parts)
        )

    return let(let(tokens, lambda tokens: _kmers(tokens, kmer_length)), build_signature)


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching components: 1 for identical texts, near 0 for unrelated."""
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.size(F.array_remove(matches, False)) / F.size(left)


def signature_to_hex(parts: Column | str) -> Column:
    """Format a signature as a string with eight lowercase hex digits per component."""
    hex_parts = F.transform(
        parts, lambda part: F.right(F.lpad(F.hex(part), 16, "0"), F.lit(8))
    )
    return F.lower(F.array_join(hex_parts, ""))


def _kmer_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~_POSITION_MASK)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)


def _kmers(tokens: Column, kmer_length: int) -> Column:
    def encode_kmer(unit: Column, end_index: Column) -> Column:
        preceding_tokens = (
            F.get(tokens, end_index - offset) for offset in range(1, kmer_length)
        )
        return _kmer_hash(F.xxhash64(unit, *preceding_tokens)).bitwiseOR(end_index)

    return F.transform(tokens, encode_kmer)


def _rehash_with_occurrence_index(by_hash: Column) -> Column:
    """Rehash each sorted k-mer with its occurrence index (the number of equal k-mers before it)."""

    def rehash(kmer: Column, index: Column) -> Column:
        hash_value = _kmer_hash(kmer)
        is_repeat = F.get(by_hash, index - 1) >= hash_value
        occurrence_index = F.when(
            is_repeat, index - count_below(by_hash, hash_value)
        ).otherwise(0)
        return _kmer_hash(F.xxhash64(hash_value, occurrence_index)).bitwiseOR(
            _kmer_position(kmer)
        )

    return F.transform(by_hash, rehash)


def _tuple_hashes(kmers: Column, ring: Column, tuple_size: int, parts: int) -> Column:
    def hash_tuple(start_index: Column) -> Column:
        min_kmers = (
            ring[(start_index + offset) % F.size(ring)] for offset in range(tuple_size)
        )
        sorted_positions = F.sort_array(F.array(*map(_kmer_position, min_kmers)))
        return F.hash(
            F.transform(sorted_positions, lambda position: _kmer_hash(kmers[position]))
        )

    starting_points = F.lit([(2**64 * part) // parts - 2**63 for part in range(parts)])
    return F.transform(
        F.transform(starting_points, lambda point: count_below(ring, point)), hash_tuple
    )
