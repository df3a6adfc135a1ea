"""Test the five-stage pipeline end to end on a synthetic corpus with a case for each stage."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kerbside.llm.queries import PACKING_TOKENIZER
from tests.llm import support
from tests.llm.support import (
    make_documents_df,
    random_text,
    table,
    tokenizer_file,
    write_table,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input dtypes and rows while the pipeline runs."""
    captured = []

    def spy_on(stage):
        def wrapper(spark, docs_df, folder):
            captured.append((docs_df.dtypes, docs_df.collect()))
            return stage(spark, docs_df, folder)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return captured


def test_each_stage_removes_only_expected_content(spark, tmp_path, inputs):
    footer = random_text(901, 8)
    passage = random_text(902, 60)
    long_text = random_text(903, 50_000)
    clean = {n: random_text(n, 20 + 5 * n) for n in range(40)}
    clean |= {
        40: f"{long_text} {passage}",
        41: f"first\n{footer}",
        42: None,
        None: random_text(904, 30),
    }
    low_quality = {
        n: random_text(n, 50).upper().replace(" ", "!! ") for n in range(100, 120)
    }
    duplicates = {
        200: f"{random_text(905, 40)}\n{footer}",
        201: clean[7],
        202: f"{clean[40]} more",
        203: "",
        204: f"{random_text(906, 90)} {passage} end",
    }
    rows = [*(clean | low_quality | duplicates).items(), (3, clean[3])]
    docs_df = make_documents_df(spark, rows, clashing=True).withColumn(
        "spans", F.lit(None).cast("string")
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [*((n, 1) for n in clean), *((n, 0) for n in low_quality), (203, 1)]
    folder = write_table(tmp_path, "labels", table(labels, LABELS_SCHEMA))

    packed_df = corpus_pipeline.run(spark, folder)

    after_quality_filter = clean | duplicates
    after_line_dedup = {
        n: text for n, text in after_quality_filter.items() if n != 201
    } | {200: random_text(905, 40)}
    after_near_dedup = {
        n: text for n, text in after_line_dedup.items() if n not in (202, 203)
    }
    after_substring_dedup = after_near_dedup | {204: f"{random_text(906, 90)} end"}
    expected_inputs = [
        after_quality_filter,
        after_line_dedup,
        after_near_dedup,
        after_substring_dedup,
    ]
    for (dtypes, stage_rows), expected in zip(inputs[1:], expected_inputs, strict=True):
        assert {
            row.doc_id: row.text for row in stage_rows
        } == expected and dtypes == docs_df.dtypes
        assert all(
            row.text is None or row.n_chars == len(row.text) for row in stage_rows
        )
        support.assert_input_columns_preserved(stage_rows)

    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    token_counts = {
        n: len(tokenizer.encode(text or "").ids) + 1
        for n, text in after_substring_dedup.items()
    }
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == token_counts


def test_empty_corpus_runs_through_all_stages(spark, tmp_path, inputs):
    write_table(tmp_path, "labels", table([], LABELS_SCHEMA))
    assert (
        corpus_pipeline.run(
            spark, write_table(tmp_path, "documents", table([]))
        ).collect()
        == []
    )
    assert [stage_rows for _, stage_rows in inputs] == [[]] * 5
