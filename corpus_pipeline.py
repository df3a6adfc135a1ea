"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All
stages except the last preserve their input columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.corpus import workspace
from kerbside.llm.lines import remove_repeated_lines
from kerbside.llm.quality import QUALITY_THRESHOLD
from kerbside.llm.queries import build_packing_plan, train_quality_model, read_table
from kerbside.llm.simhash import drop_near_duplicates
from kerbside.llm.substrings import remove_repeated_passages
from kerbside.sources.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop low-scoring documents.

    Null and empty texts are scored like any other, and duplicate rows get the same result. If
    there are no labels, all documents are kept.
    """
    return docs.filter(
        train_quality_model(docs, sf_dir).assess("text").score >= QUALITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    Null and empty texts and rows without an id are kept. Duplicate rows get the same edits.
    """
    return _apply_text_removal(docs, remove_repeated_lines)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of near duplicates.

    Duplicate rows belong to the same cluster, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents left blank.

    Null and empty texts and rows without an id are kept. Duplicate rows get the same edits.
    """
    return _apply_text_removal(docs, remove_repeated_passages)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into sequences. A null or empty text counts as one token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark, "pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "pipeline")


def _apply_text_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``remove_fn``, drop documents it leaves blank, and update ``n_chars`` if present."""
    df = remove_fn(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("given"))
    )
    updates = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = [
        updates.get(name, F.col("given")[name]).alias(name) for name in docs.columns
    ]
    return df.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(
        columns
    )
