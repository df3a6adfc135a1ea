"""Test Order MinHash signatures against a reference implementation and edits of known size."""

from __future__ import annotations

import random
import struct
from collections import Counter

import pytest
import xxhash

from kerbside.llm.order_minhash import signature_to_hex, signature_similarity, signature
from kerbside.sources.tables import literal_df
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text, words_of

HASH_BITS = 2**64 - 2**30


def minimal_tuples(text):
    """Yield the two lowest-ranked k-mer occurrences for each signature part, in text order."""

    def chain_hash(parts):
        value = 42
        for part in parts:
            value = xxhash.xxh64_intdigest(part, value)
        return value & HASH_BITS

    words = [word.encode() for word in words_of(text)]
    kmer_counts = Counter()
    occurrences = []
    kmers = [
        chain_hash(words[max(pos - 4, 0) : pos + 1][::-1]) for pos in range(len(words))
    ]
    for pos, kmer in enumerate(kmers):
        occurrences.append(
            (
                chain_hash(
                    [struct.pack("<Q", kmer), struct.pack("<i", kmer_counts[kmer])]
                ),
                pos,
            )
        )
        kmer_counts[kmer] += 1
    for part in range(64):
        ranked = sorted(
            ((value - 2**63 - (part << 58)) % 2**64, pos) for value, pos in occurrences
        )
        yield [kmers[pos] for pos in sorted(pos for _, pos in ranked[:2])]


def compute_similarities(spark, pairs, **options):
    pairs_df = literal_df(spark, {"one": "string", "other": "string"}, pairs)
    similarity_df = pairs_df.select(
        signature_similarity(signature("one", **options), signature("other", **options))
    )
    return [value for (value,) in similarity_df.collect()]


def test_similarity_matches_reference_implementation(spark):
    rng = random.Random(9)
    texts = [
        " ".join(rng.choices("ab", k=count)) for count in (1, 2, 3, 8, 40, 41, 64, 300)
    ]
    pairs = [(text, f"{text} {suffix}") for text in texts for suffix in texts]
    pairs += list(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:], strict=False))
    part_matches = [map(list.__eq__, *map(minimal_tuples, pair)) for pair in pairs]
    assert compute_similarities(spark, pairs) == [
        sum(matches) / 64 for matches in part_matches
    ]


def test_similarity_decreases_with_edit_distance(spark):
    words = random_text(1, 3000).split()
    pairs = [
        (" ".join(words), " ".join([random_text(2, n), *words[n:]]))
        for n in (0, 100, 1000, 3000)
    ]
    identical, small_edit, large_edit, unrelated = compute_similarities(spark, pairs)
    assert 1 == identical > small_edit > large_edit > unrelated == 0


def test_order_and_repetition_affect_similarity_of_equal_kmer_sets(spark):
    text_a = random_text(1, 2000)
    text_b = random_text(2, 2000)
    pairs = [
        (f"{text_a} {text_b}", f"{text_b} {text_a}"),
        (text_a, f"{text_a} {text_a}"),
    ]
    similarities = compute_similarities(spark, pairs, kmer_length=1, parts=512)
    assert similarities == pytest.approx([0.5, 0.25], abs=0.08)


def test_supports_character_kmers(spark):
    text = random_text(1, 300).replace(" ", "")
    assert compute_similarities(spark, [(text, f"x{text}")], unit="(?s).")[0] > 0.9


def test_edge_case_and_long_texts_have_distinct_fingerprints(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 200_000), "la " * 100_000]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), *((None, text) for text in texts)], clashing=True
    )
    actual = docs_df.withColumn(
        "fingerprint", signature_to_hex(signature("text"))
    ).collect()
    assert len({(row.text, row.fingerprint) for row in actual}) == len(texts)
    assert all(
        (row.fingerprint == "0" * 512) == (not words_of(row.text)) for row in actual
    )
    assert len({row.fingerprint for row in actual}) == len(
        {tuple(words_of(t)) for t in texts}
    )
    support.assert_input_columns_preserved(actual)
