"""Test document chunking, sequence packing and lower bounds on the bin count."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm import token_pieces
from kerbside.llm.bins import best_fit_decreasing, bin_count_lower_bound
from kerbside.llm.packing import assemble_sequences, pack_sequences
from kerbside.llm.token_pieces import tokenize_and_chunk
from kerbside.session import default_settings
from kerbside.sources.tables import literal_df
from tests.llm import support
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    tokenizer_file,
)


def optimal_bin_count(lengths, capacity):
    def count_next_fit_bins(ordered_lengths):
        bin_count, remaining = 0, 0
        for length in ordered_lengths:
            bin_count, remaining = (
                (bin_count, remaining - length)
                if length <= remaining
                else (bin_count + 1, capacity - length)
            )
        return bin_count

    return min(map(count_next_fit_bins, set(permutations(lengths))))


def group_and_check_sequences(rows, capacity):
    """Group rows by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk.length or 0 for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and total <= capacity
    return sequences


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 11), max_size=7), st.integers(11, 14))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    sizes = np.array(lengths, np.int64)
    bins_used = len(set(best_fit_decreasing(sizes, capacity)[0]))
    assert (
        sum(lengths) / capacity
        <= bin_count_lower_bound(sizes, capacity)
        <= optimal_bin_count(lengths, capacity)
    )
    assert optimal_bin_count(lengths, capacity) <= bins_used


def test_lower_bound_is_tighter_than_total_size_bound():
    assert bin_count_lower_bound(np.full(30, 34), 100) == 15
    assert bin_count_lower_bound(np.array([80] * 10 + [21] * 8), 100) == 12


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 4, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 5, 0])


def test_exchanges_reduce_sequence_count_and_keep_partition_stats_accurate(spark):
    rng = random.Random(6)
    lengths = [*(rng.randint(20, 70) for _ in range(1200)), 0, None, 100, 100]
    chunks_df = literal_df(spark, {"length": "int"}, zip(lengths))
    chunks_df = chunks_df.withColumns(
        dict.fromkeys([*COLLIDING_COLUMNS, "offset"], F.lit("own"))
    )
    before, after = (
        pack_sequences(chunks_df, 100, 60, exchanges).collect() for exchanges in (0, 3)
    )
    assert len(group_and_check_sequences(after, 100)) < len(
        group_and_check_sequences(before, 100)
    )
    assert sorted((row.length for row in after), key=str) == sorted(lengths, key=str)
    support.assert_input_columns_preserved(after)

    for partition_id in {row.sequence_id >> 32 for row in after}:
        partition_rows = [row for row in after if row.sequence_id >> 32 == partition_id]
        lower_bound = bin_count_lower_bound(
            np.array([row.length or 0 for row in partition_rows]), 100
        )
        partition_stats = {
            (row.partition_bins, row.partition_bound) for row in partition_rows
        }
        assert partition_stats == {
            (len(group_and_check_sequences(partition_rows, 100)), lower_bound)
        }


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(Exception, match="must be from 0 to 100"):
        pack_sequences(spark.range(101, 102, 1, 1).toDF("length"), 100)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_assembled_sequences_preserve_all_token_ids(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, random_text(1, 160_000), "a " * 255, "a " * 256, "same"]
        )
    )
    rows += [rows[-1], (None, "no id")]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, rows, clashing=True), tokenizer_file(name), 256
    )
    packed_df = pack_sequences(chunks_df, 256)

    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, pos // 256, pos, ids[pos : pos + 256])
            for pos in range(0, len(ids), 256)
        ]
    actual = []
    assembled = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for sequence_id, chunks in group_and_check_sequences(
        packed_df.collect(), 256
    ).items():
        ids = np.frombuffer(assembled[sequence_id].ids, "<u4").tolist()
        assert assembled[sequence_id].doc_ids == [chunk.doc_id for chunk in chunks]
        actual += [
            (c.doc_id, c.piece, c.start, ids[c.offset : c.offset + c.length])
            for c in chunks
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_word_cache_overflow_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(token_pieces, "_REMEMBERED_WORDS", 50)
    path = tokenizer_file("word_bpe_49k.json")
    texts = [random_text(n % 7, n % 30) for n in range(90)]
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        chunks = (
            tokenize_and_chunk(make_documents_df(spark, enumerate(texts)), path)
            .orderBy("doc_id")
            .collect()
        )
    expected = [
        [*encoding.ids, 0] for encoding in map(Tokenizer.from_file(path).encode, texts)
    ]
    assert [np.frombuffer(chunk.ids, "<u4").tolist() for chunk in chunks] == expected
