"""Test substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm.arrays import lengths_to_offsets
from kerbside.llm.relative_lz import ReferenceBlock
from kerbside.llm.substrings import remove_repeated_passages
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text, words_of


def duplicate_positions(sequences, window):
    seen, positions = set(), set()
    for seq_index, words in enumerate(sequences):
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                positions |= {(seq_index, start + offset) for offset in range(window)}
            seen.add(ngram)
    return positions


def make_reference_block(sequences):
    return ReferenceBlock(
        np.concatenate(sequences), lengths_to_offsets([len(s) for s in sequences])
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), min_size=1),
    st.integers(1, 6),
)
def test_block_repeats_match_brute_force(sequences, window):
    spans = zip(*make_reference_block(sequences).repeats(window), strict=True)
    actual = {
        (seq_index, start + offset)
        for seq_index, start, length in spans
        for offset in range(length)
    }
    assert actual == duplicate_positions(sequences, window)


def test_detects_repeat_spanning_greedy_factor_boundary():
    block = make_reference_block([[0, 1, 2], [1, 2, 3, 4], [0, 1, 2, 3, 4]])
    assert block.factors()[1].tolist() == [0, 0, 0, 2, 0, 0, 3, 2]
    assert [column.tolist() for column in block.repeats(4)] == [[2], [1], [4]]


@pytest.mark.parametrize(("window", "per_anchor"), [(20, 1000), (9, 3), (1, 1000)])
def test_retained_words_match_brute_force(spark, window, per_anchor):
    rng = random.Random(1)
    passage = random_text(1, 60)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(150)]
    texts += [
        f"{random_text(n, 9)}\n{passage}\t{random_text(n + 500, 9)}"
        for n in range(10, 100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 3000,
        "la di " * 50,
        passage.upper(),
        passage[:110],
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts)), window, per_anchor
    )

    removed_positions = duplicate_positions(map(words_of, texts), window)
    for row, text in zip(result_df.orderBy("doc_id").collect(), texts, strict=True):
        expected_words = [
            word
            for pos, word in enumerate(words_of(text))
            if (row.doc_id, pos) not in removed_positions
        ]
        assert (words_of(row.text), row.n_removed) == (
            expected_words,
            len(words_of(text)) - len(expected_words),
        )
        assert row.n_removed or row.text == text


def test_handles_edge_cases_and_long_texts_and_preserves_columns(spark):
    short_text = random_text(1, 30)
    long_text = random_text(2, 120_000)
    rows = [
        (1, short_text),
        (1, short_text),
        (2, long_text),
        (3, f"new\n{long_text}\n\nend\there"),
        (None, short_text),
    ]
    rows += [(4, f"{short_text} one"), (4, f"{short_text} two"), (None, None)]
    actual = remove_repeated_passages(
        make_documents_df(spark, rows, clashing=True)
    ).collect()
    expected = [
        *rows[:3],
        (3, "new\nend\there"),
        (None, ""),
        (4, "one"),
        (4, "two"),
        (None, None),
    ]
    assert sorted((row[:2] for row in actual), key=repr) == sorted(expected, key=repr)
    assert [row.spans for row in actual if row.doc_id == 3] == [[(1, 120_001)]]
    support.assert_input_columns_preserved(actual)
