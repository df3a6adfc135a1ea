"""Tests for streaming exact deduplication across batches, restarts, hash collisions and file changes."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kerbside.llm.exact import ExactDeduplicator
from tests.llm.support import EDGE_CASE_TEXTS, random_text, table, words_of, write_table
from tests.support import files_under

LONG_TEXT = random_text(1, 200_000)
DELIVERIES = [
    [(5, "a b"), (6, "ab"), (7, "cd"), (7, "cd"), (None, "e f"), (8, LONG_TEXT)],
    [
        (4, "a\tb"),
        (9, " c d "),
        (10, "e\nf"),
        (11, "AB"),
        (None, "gh"),
        (12, f"{LONG_TEXT}\n"),
    ],
    list(enumerate(EDGE_CASE_TEXTS, 20)),
]


def expected_dedup_results(deliveries):
    groups = defaultdict(list)
    for doc_id, text in (row for rows in deliveries for row in rows):
        groups["".join(words_of(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, member in enumerate(sorted(members)):
            yield member[2], min(members)[2], len(members), rank == 0, digest


def assert_dedup_results(result_df, deliveries, columns=5):
    expected = sorted(
        (row[:columns] for row in expected_dedup_results(deliveries)), key=repr
    )
    assert sorted((row[:columns] for row in result_df.collect()), key=repr) == expected


def write_delivery(input_dir, index):
    arrow_table = table(DELIVERIES[index])
    for name in ("digest", "locator", "content", "_metadata"):
        arrow_table = arrow_table.append_column(
            name, pa.array(["own"] * len(arrow_table))
        )
    return write_table(input_dir, str(index), arrow_table)


def test_deduplicates_new_files_against_stored_state_after_failed_batch(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in box [1]"
    root = str(tmp_path / "root")
    assert_dedup_results(
        ExactDeduplicator(spark, write_delivery(input_dir, 0), root).catch_up(),
        DELIVERIES[:1],
    )
    assert any(path.suffix == ".changelog" for path in files_under(root))
    write_delivery(input_dir, 1), write_delivery(input_dir, 2)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ExactDeduplicator, "_fetch", None)
        ExactDeduplicator(spark, str(input_dir), root).catch_up(bytes_per_batch=1)
    assert_dedup_results(
        ExactDeduplicator(spark, str(input_dir), root).catch_up(1), DELIVERIES
    )
    assert_dedup_results(
        ExactDeduplicator(spark, str(input_dir), root).catch_up(1), DELIVERIES
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    deliveries = [
        [(1, "ab"), (2, "cde"), (3, "fgh"), (4, "f gh")],
        [(5, "xy"), (6, "a"), (7, "a")],
    ]
    for index, rows in enumerate(deliveries):
        write_table(tmp_path, str(index), table(rows))
    deduplicator = ExactDeduplicator(
        spark, str(tmp_path), digest=lambda c: F.length(c).cast("string")
    )
    assert_dedup_results(
        deduplicator.catch_up(bytes_per_batch=1), deliveries, columns=4
    )


def test_detects_modified_file_on_next_digest_match(spark, tmp_path):
    deduplicator = ExactDeduplicator(
        spark, write_table(tmp_path, "old", table([(1, "text")]))
    )
    deduplicator.catch_up()
    write_table(tmp_path, "old", table([(1, "rewritten")]))
    write_table(tmp_path, "new", table([(2, "text")]))
    with pytest.raises(StreamingQueryException, match="has changed since it was read"):
        deduplicator.catch_up()
