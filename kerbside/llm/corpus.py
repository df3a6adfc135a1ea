"""Spark helpers shared by the operators: document keys, scratch space and text UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.arrays import iter_text_slices
from kerbside.session import default_settings
from kerbside.sources.storage import Scratch

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies and orders documents. Neither column is ever null.
DOC_KEY = ["doc", "variant"]

MAX_ID = 2**63 - 1

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch is held off-heap twice: once in the JVM and once in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def wrap_with_doc_key(docs_df: DataFrame) -> DataFrame:
    """Add ``DOC_KEY`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs_df.select(
        F.coalesce("doc_id", F.lit(MAX_ID)).alias("doc"),
        F.xxhash64("text", F.isnull("doc_id")).alias("variant"),
        F.struct("*").alias("row"),
    )


def unwrap_rows(wrapped_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or overwriting columns from ``result_cols``."""
    row = F.col("row")
    for name in result_cols:
        row = row.withField(name, F.col(name))
    return wrapped_df.withColumns(result_cols).select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    highest_bit = F.length(F.bin(F.size(sorted_array))) - 1
    return F.aggregate(F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), advance)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """Provide shared scratch space for a multi-step job and delete it on exit.

    Each step materializes its output, so its shuffle files are released as soon as it finishes and
    losing an executor recomputes at most one step. Aggregates are also materialized before they are
    joined back to rows, because only then can adaptive query execution split a skewed join key.
    """
    with default_settings(spark, _STEP_SETTINGS), Scratch(spark, purpose) as scratch:
        yield scratch


def make_batch_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that maps a task's Arrow batches to one ``return_type`` value per input row.

    Python workers are reused across tasks, so unused Arrow memory is released after each batch.
    """

    def iter_with_cleanup(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield batch
            pa.default_memory_pool().release_unused()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(iter_with_cleanup(batches))

    return F.arrow_udf(process_batches, return_type)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that applies ``func`` to slices of whole texts, with nulls as empty strings."""
    return make_batch_udf(
        lambda batches: map(func, iter_text_slices(batches)), return_type
    )
