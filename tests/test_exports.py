"""Tests for the denormalized export and bulk load files. The edge-case strings are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import duckdb
import pytest

from kerbside.plans import bulk_export
from kerbside.plans.export import export_bookings_wide
from kerbside.sources.load_files import read_load_files, write_load_files
from kerbside.sources.tables import literal_df
from tests.support import collect_sorted, values


def test_wide_export_partitions_by_month_and_overwrites_previous_export(
    spark, tables, warehouse
):
    for days in (["2023-05-05"], ["2024-01-05", "2024-01-31", "2024-02-01"]):
        folder = tables(
            bookings=[{"booking_id": day, "booking_date": day} for day in days]
        )
        export_bookings_wide(spark, folder, warehouse.root)
    exported_df = warehouse.read("bookings_wide")
    assert values(exported_df, "booking_id") == days
    partitions = {Path(path).parent.name for path in exported_df.inputFiles()}
    assert partitions == {"booking_month=2024-01-01", "booking_month=2024-02-01"}


def test_load_files_round_trip(spark, tmp_path):
    schema = {"text": "string", "at": "timestamp_ntz", "amount": "decimal(12,2)"}
    texts = [None, "", "\\N", "a\tb\nc\rd", "\\t", "\\\t\\\\n\\", 'é "q"']
    df = literal_df(
        spark, schema, ((t, "2024-03-10T02:30:00.000001", 0) for t in texts)
    )
    write_load_files(df, str(tmp_path / "out"))
    assert collect_sorted(
        read_load_files(spark, str(tmp_path / "out"), schema)
    ) == collect_sorted(df)
    lines = next((tmp_path / "out").glob("part-*")).read_text().split("\n")
    assert [line.split("\t")[0] for line in lines[:4]] == [
        r"\N",
        "",
        r"\\N",
        r"a\tb\nc\rd",
    ]


def test_bulk_export_satisfies_schema_constraints(
    spark, warehouse, awkward_folder, monkeypatch
):
    counts_df = bulk_export.export_database_load_files(
        spark, awkward_folder, warehouse.root
    )
    monkeypatch.setattr(bulk_export, "_definition", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        bulk_export.export_load_files(warehouse.current())
    (export_dir,) = Path(warehouse.root, "exports").glob("[0-9]*")

    conn = duckdb.connect().execute((export_dir / "schema.sql").read_text())
    for entry in json.loads((export_dir / "manifest.json").read_text()):
        table_name = entry["table"]
        schema = warehouse.current().table(entry["table"]).columns
        line_count = sum(
            (export_dir / file).read_bytes().count(b"\n") for file in entry["files"]
        )
        assert (line_count, list(schema)) == (entry["row_count"], entry["columns"])
        arrow_table = read_load_files(
            spark, str(export_dir / table_name), schema
        ).toArrow()
        conn.from_arrow(arrow_table).insert_into(table_name)
    for bad_insert in (
        "cancellations VALUES ('none', 'DRIVER', NULL)",
        "customers FROM customers",
    ):
        with pytest.raises(duckdb.ConstraintException):
            conn.execute(f"INSERT INTO {bad_insert}")

    violations_df = spark.read.json(str(export_dir / "withheld")).filter(
        "size(broken) > 0"
    )
    assert violations_df.count() == sum(values(counts_df, "withheld_rows")) > 0
