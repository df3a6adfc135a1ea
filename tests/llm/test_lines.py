"""Tests for the distributed suffix array and the line deduplication built on it."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest

from kerbside.llm.corpus import workspace
from kerbside.llm.doubling import build_suffix_and_lcp_arrays
from kerbside.llm.lines import remove_repeated_lines
from kerbside.llm.queries import line_dedup
from kerbside.session import default_settings
from kerbside.sources.tables import literal_df
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    table,
    write_table,
)

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def filled_lines(text):
    trimmed = (line.strip(" \t\v\f\r") for line in (text or "").split("\n"))
    return [line for line in trimmed if line]


def expected_retained_lines(texts, min_lines, min_chars, min_occurrences):
    occurrences = Counter(
        tuple(lines[start:stop])
        for lines in map(filled_lines, texts)
        for stop in range(len(lines) + 1)
        for start in range(stop)
    )
    seen = set()
    for lines in map(filled_lines, texts):
        removed_positions = set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                span = tuple(lines[start:stop])
                is_long = len(span) >= min_lines or len("".join(span)) >= min_chars
                if span in seen and (is_long or occurrences[span] >= min_occurrences):
                    removed_positions.update(range(start, stop))
                seen.add(span)
        yield [
            line
            for position, line in enumerate(lines)
            if position not in removed_positions
        ]


def test_ranks_and_lcp_lengths_match_sorted_suffixes(spark):
    rng = random.Random(1)
    sequences = [rng.choices(range(2), k=rng.randrange(1, 12)) for _ in range(30)]
    sequences += [[1] * 13, [1] * 13]
    rows = [
        (n, position, symbol)
        for n, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    symbols_df = literal_df(
        spark, {"n": "int", "position": "int", "rank": "bigint"}, rows
    )
    with default_settings(spark, MANY_PARTITIONS), workspace(spark, "test") as scratch:
        suffix_rows, lcp_rows = (
            df.collect()
            for df in build_suffix_and_lcp_arrays(symbols_df, ["n"], scratch)
        )

    ranked_suffixes = sorted(
        {(row.rank, tuple(sequences[row.n][row.position :])) for row in suffix_rows}
    )
    ranks, ordered_suffixes = zip(*ranked_suffixes, strict=True)
    assert len(suffix_rows) == len(rows) and list(ordered_suffixes) == sorted(
        set(ordered_suffixes)
    )
    lcp_lengths = [
        len(commonprefix(pair))
        for pair in zip([(), *ordered_suffixes], ordered_suffixes, strict=False)
    ]
    assert sorted(map(tuple, lcp_rows)) == list(zip(ranks, lcp_lengths, strict=True))


@pytest.mark.parametrize("min_occurrences", [5, 200, 10_000])
@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 20), (5, 1000)])
def test_retained_lines_match_brute_force(spark, min_lines, min_chars, min_occurrences):
    rng = random.Random(2)
    line_pool = [
        "}",
        "{",
        " }\r",
        "",
        "twelve chars",
        "a line that is long enough by itself",
    ]
    texts = [
        "\n".join(rng.choices([*line_pool, f"own {n}"], k=n % 14)) for n in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    thresholds = min_lines, min_chars, min_occurrences
    result_df = remove_repeated_lines(
        make_documents_df(spark, enumerate(texts)), *thresholds
    )

    expected = expected_retained_lines(texts, *thresholds)
    for row, text, expected_lines in zip(
        result_df.orderBy("doc_id").collect(), texts, expected, strict=True
    ):
        assert filled_lines(row.text) == expected_lines
        assert row.n_removed == len(filled_lines(text)) - len(expected_lines)
        assert row.n_removed or row.text == text


def test_keeps_frequent_short_footer_only_in_first_document(spark, tmp_path):
    # The pages and their footer are synthetic.
    bodies = [f"page {n}\nYes." if n in (1, 2) else f"page {n}" for n in range(60)]
    texts = [body if n % 3 else f"{body}\nRead more" for n, body in enumerate(bodies)]
    folder = write_table(tmp_path, "documents", table(enumerate(texts)))
    result_df = line_dedup(spark, folder)

    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
        texts[0],
        *bodies[1:],
    ]
    assert_matches_sql(result_df, folder, "documents", "line_dedup")


def test_deduplicates_short_spans_at_five_occurrences_counting_duplicate_rows_once(
    spark,
):
    rare_rows = [(n, f"four\nown {n}") for n in (0, 1, 2, 3, 3)]
    frequent_rows = [(n, f"five\ntimes\nown {n}") for n in range(4, 9)]
    result_df = remove_repeated_lines(
        make_documents_df(
            spark, [*rare_rows, *frequent_rows, (9, "\n".join("xaxbxcxdx"))]
        )
    )
    deduplicated_rows = [
        *((n, f"own {n}") for n in range(5, 9)),
        (9, "\n".join("xabcd")),
    ]
    assert sorted(row[:2] for row in result_df.collect()) == [
        *rare_rows,
        frequent_rows[0],
        *deduplicated_rows,
    ]


def test_handles_edge_case_rows_long_texts_and_colliding_columns(spark):
    short_text = "a\nb\nc"
    long_text = "\n".join(map(str, range(50_000)))
    rows = [
        (1, short_text),
        (1, short_text),
        (2, long_text),
        (3, f"new\n\n{long_text}\n\nend"),
        (None, short_text),
    ]
    rows += [(4, "a\n\nb\n \nc\none"), (4, f"two\n{short_text}"), (None, None)]
    actual = remove_repeated_lines(
        make_documents_df(spark, rows, clashing=True)
    ).collect()
    expected = [
        *rows[:3],
        (3, "new\n\n\nend"),
        (None, ""),
        (4, "one"),
        (4, "two"),
        (None, None),
    ]
    assert sorted((row[:2] for row in actual), key=repr) == sorted(expected, key=repr)
    assert [row.spans for row in actual if row.doc_id == 3] == [[(1, 50_001)]]
    support.assert_input_columns_preserved(actual)
