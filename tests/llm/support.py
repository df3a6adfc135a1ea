"""Small synthetic document tables and shared helpers for the operator tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbside.crosscheck import get_sql
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "  padded\twords\r\non lines \n\n",
    "no\xa0break space and a \x00 null byte",
    "ÉCOLE École İstanbul ΟΔΟΣ straße é ́",
    "数据没有空格的文本 🙂🙂 𝔘𝔫𝔦",
    "<s> </s> <unk> <0x41> <|endoftext|> it's ▁marked",
]

# Column names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = [
    "row",
    "doc",
    "variant",
    "start",
    "stop",
    "rank",
    "first",
    "given",
    "slot",
    "a.b c",
]


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generate random words that are unlikely to form repeated n-grams."""
    rng = random.Random(seed)
    lengths = rng.choices(range(2, 10), k=num_words)
    return " ".join(
        "".join(rng.choices("aeinorstldhm", k=length)) for length in lengths
    )


def table(rows: Iterable[Sequence], schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from row tuples."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text) pairs, optionally with ``COLLIDING_COLUMNS``."""
    docs_df = spark.createDataFrame(table(rows)).repartition(3)
    return docs_df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in COLLIDING_COLUMNS if clashing)
    )


def write_table(folder: Path, name: str, arrow_table: pa.Table) -> str:
    """Write a table to ``folder`` as Parquet and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def assert_input_columns_preserved(rows: Sequence) -> None:
    """Assert that the ``COLLIDING_COLUMNS`` passed through unchanged."""
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"own"}


def assert_matches_sql(
    result_df: DataFrame, folder: str, source_table: str, query_name: str
) -> None:
    """Assert that a result matches the named SQL query, run in DuckDB against ``source_table``."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {source_table} AS SELECT * FROM '{folder}/{source_table}.parquet'"
    )
    assert_same_rows(
        result_df.toArrow(), connection.sql(get_sql(query_name)).to_arrow_table()
    )
