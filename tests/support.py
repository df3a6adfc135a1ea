"""Helpers for writing small test datasets and comparing results with DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from kerbside.crosscheck import expand_placeholders, get_sql
from kerbside.sources.tables import INPUT_COLUMNS

_PRIMITIVE_TYPES = {
    "string": (pa.string(), str),
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
}


def sample_folder(name: str) -> str:
    """Return the path to a sample dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_COLUMNS.items():
        rows = list(tables.pop(name, ()))
        assert all(set(row) <= set(schema) for row in rows)
        arrays = {
            column: _to_arrow_array([row.get(column) for row in rows], data_type)
            for column, data_type in schema.items()
        }
        pq.write_table(pa.table(arrays), folder / f"{name}.parquet")
    assert not tables
    return str(folder)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in INPUT_COLUMNS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def run_sql(folder: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query after expanding placeholders for the library's SQL."""
    return connect(folder).sql(expand_placeholders(sql)).fetchall()


def assert_matches_sql(
    result_df: DataFrame,
    folder: str,
    query_name: str,
    ignored_columns: Sequence[str] = (),
) -> None:
    """Assert that a result matches the named SQL query, excluding ``ignored_columns``."""
    expected = connect(folder).sql(get_sql(query_name)).to_arrow_table()
    assert_same_rows(result_df.toArrow().drop_columns(list(ignored_columns)), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a 1e-9 relative tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given columns, as sorted tuples with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in collect_sorted(df, column)]


def files_under(folder: str | Path) -> set[Path]:
    """Return all files under ``folder``, recursively."""
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def _to_arrow_array(raw_values: list, data_type: str) -> pa.Array:
    if data_type.startswith("decimal"):
        arrow_type = pa.decimal128(
            *map(int, data_type[len("decimal(") : -1].split(","))
        )
        return pa.array(
            [None if v is None else Decimal(str(v)) for v in raw_values], arrow_type
        )
    arrow_type, convert = _PRIMITIVE_TYPES[data_type]
    return pa.array(
        [None if value is None else convert(value) for value in raw_values], arrow_type
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[list[str], list[float]]:
        floats = [value for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
