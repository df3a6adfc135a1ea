"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from kerbside.llm.corpus import workspace
from kerbside.llm.gray_index import (
    PageIndex,
    link_similar_fingerprints,
    find_candidate_page_pairs,
)
from kerbside.llm.simhash import drop_near_duplicates, near_duplicate_groups
from kerbside.sources.tables import literal_df
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text, words_of

SETTINGS = [(4, None, 1024), (4, 3, 2), (3, 1, 7), (0, None, 5)]


def fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[pos : pos + 4]), 42)
        for pos in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_distance(fingerprints, max_distance):
    pairs = ((i, j) for i in range(len(fingerprints)) for j in range(len(fingerprints)))
    return [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= max_distance
    ]


def component_labels(node_count, edges):
    labels = list(range(node_count))
    while unmerged_edges := [(i, j) for i, j in edges if labels[i] != labels[j]]:
        for i, j in unmerged_edges:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels


def clustered_fingerprints(count):
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("count", [1, 5, 16, 300])
def test_page_index_search_matches_brute_force(count):
    fingerprints = clustered_fingerprints(count)[:count]
    actual = zip(
        *PageIndex(fingerprints).search(fingerprints, 4, np.uint64(0)), strict=True
    )
    assert sorted(actual) == pairs_within_distance(fingerprints.tolist(), 4)


@pytest.mark.parametrize("distance, key_fields, page_size", SETTINGS)
def test_connected_components_are_independent_of_page_layout(
    spark, distance, key_fields, page_size
):
    fingerprints = clustered_fingerprints(600).view(np.int64).tolist()
    fingerprints_df = literal_df(spark, {"fingerprint": "bigint"}, zip(fingerprints))
    with workspace(spark, "test") as scratch:
        linked_pairs = link_similar_fingerprints(
            fingerprints_df, distance, scratch, key_fields, page_size
        ).collect()
    edges = [
        (fingerprints.index(source), fingerprints.index(target))
        for source, target in linked_pairs
    ]
    expected = component_labels(
        len(fingerprints), pairs_within_distance(fingerprints, distance)
    )
    assert component_labels(len(fingerprints), edges) == expected


@pytest.mark.parametrize("count", [0, 1, 2, 5, 1500])
def test_skewed_key_pages_are_paired_only_within_hamming_distance(spark, count):
    pages_df = spark.range(0, count, 1, 7).selectExpr(
        "monotonically_increasing_id() AS page",
        "0L AS key_bits",
        "id ^ shiftright(id, 1) AS ones",
        "~ones AS zeros",
        "array(ones) AS members",
    )
    with workspace(spark, "test") as scratch:
        actual = find_candidate_page_pairs(
            scratch.materialize(pages_df), 2, scratch
        ).collect()
    rows = pages_df.collect()
    close_pairs = pairs_within_distance([row.ones for row in rows], 2)
    assert sorted(actual) == [
        (rows[i].page, rows[j].page) for i, j in close_pairs if i < j
    ]


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c", "A  b\nC", "a b c d e", random_text(1, 20_000)]
    texts += [f"{random_text(n % 3, 400)} {random_text(n, n % 11)}" for n in range(90)]
    fingerprints = [fingerprint(text) for text in texts]
    component_ids = component_labels(len(texts), pairs_within_distance(fingerprints, 4))
    assert len(set(component_ids)) < len(set(fingerprints))

    actual = (
        near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == fingerprints
    assert [row.component_id for row in actual] == component_ids


def test_dedup_keeps_one_row_per_group_for_edge_cases(spark):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    long_text = random_text(3, 300_000)
    expected = [
        (1, text_a),
        (None, text_b),
        (2, long_text),
        (2, "another text"),
        (4, None),
    ]
    rows = [
        *expected,
        (1, text_a),
        (None, text_a),
        (None, text_b),
        (3, f"{long_text} more"),
        (5, ""),
        (None, None),
    ]
    actual = drop_near_duplicates(
        make_documents_df(spark, rows, clashing=True)
    ).collect()
    assert sorted((row[:2] for row in actual), key=repr) == sorted(expected, key=repr)
    support.assert_input_columns_preserved(actual)
