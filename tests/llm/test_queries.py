"""Test the queries end to end on sample tables, edge-case texts and empty tables."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbside.llm import queries
from kerbside.llm.bins import bin_count_lower_bound
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    table,
    tokenizer_file,
    write_table,
)
from tests.support import sample_folder, collect_sorted

QUERIES_WITH_SQL = {
    queries.substring_dedup: "documents",
    queries.line_dedup: "documents",
    queries.exact_dedup: "documents",
    queries.url_verdicts: "pages",
}
QUERIES_WITHOUT_SQL = [
    queries.quality_scores,
    queries.piece_round_trip,
    queries.token_counts,
    queries.sequence_packing,
    queries.simhash_groups,
]


@pytest.fixture(scope="module")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(sample):
    return {row["doc_id"]: row["text"] for row in read(sample, "documents").to_pylist()}


def read(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet")


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample, query):
    assert_matches_sql(
        query(spark, sample), sample, QUERIES_WITH_SQL[query], query.__name__
    )


def test_substring_dedup_matches_reference_sql_on_edge_cases(spark, tmp_path):
    folder = write_table(
        tmp_path, "documents", table(enumerate([*EDGE_CASE_TEXTS, " la\n" * 30]))
    )
    result_df = queries.substring_dedup(spark, folder)
    assert_matches_sql(result_df, folder, "documents", "substring_dedup")


@pytest.mark.parametrize("query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, sample, tmp_path, query):
    for table_name in ("documents", "labels", "pages"):
        write_table(tmp_path, table_name, read(sample, table_name)[:0])
    assert query(spark, str(tmp_path)).collect() == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    labels = {
        row["doc_id"]: row["quality"] for row in read(sample, "labels").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in labels.items()
    ]
    write_table(
        tmp_path,
        "labels",
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
    )
    folder = write_table(tmp_path, "documents", read(sample, "documents"))

    actual = collect_sorted(queries.quality_scores(spark, sample))
    assert actual == collect_sorted(queries.quality_scores(spark, folder))
    assert {row[0] for row in actual if row[1]} & set(labels) == held_out_ids
    assert (
        np.mean([row[3] == labels[row[0]] for row in actual if row[0] in held_out_ids])
        >= 0.98
    )


def test_sample_token_ids_and_counts_match_sentencepiece(spark, sample, texts):
    processor = SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_MODEL))
    expected_ids = {doc_id: processor.encode(text) for doc_id, text in texts.items()}
    encoded_rows = queries.piece_round_trip(spark, sample).collect()
    assert {row.doc_id: row.ids for row in encoded_rows if row.lossless} == expected_ids
    token_counts = (
        queries.token_counts(spark, sample).select("doc_id", "n_tokens").collect()
    )
    assert dict(token_counts) == {
        doc_id: len(ids) for doc_id, ids in expected_ids.items()
    }


def test_sample_packing_is_within_one_percent_of_lower_bound(spark, sample, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for n, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append((doc_id, n, n * 2048, len(chunk), zlib.crc32(chunk)))
    actual = collect_sorted(queries.sequence_packing(spark, sample))
    assert [row[:5] for row in actual] == sorted(expected)
    lower_bound = bin_count_lower_bound(np.array([row[3] for row in actual]), 2048)
    assert lower_bound <= len({row[5] for row in actual}) <= 1.01 * lower_bound


def test_fingerprints_have_sixteen_hex_digits(spark, tmp_path):
    folder = write_table(
        tmp_path, "documents", table([(1, None), (2, ""), (3, "Word")])
    )
    word_hash = spark.sql("SELECT format_string('%016x', xxhash64('word'))").first()[0]
    expected = [(1, "0" * 16, 1), (2, "0" * 16, 1), (3, word_hash, 3)]
    assert collect_sorted(queries.simhash_groups(spark, folder)) == expected
