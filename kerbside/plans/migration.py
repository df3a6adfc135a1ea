"""Schema evolution without rewriting data files.

Version 1 is the schema of the plain Parquet tables. Version 2, the warehouse schema, widens the
amount columns and adds lineage columns to staging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from kerbside.functions.measures import sum_or_zero
from kerbside.plans.deliveries import ingest_deliveries
from kerbside.sources.archive import restore_deliveries
from kerbside.sources.storage import Scratch
from kerbside.sources.tables import (
    INPUT_COLUMNS,
    Columns,
    Dataset,
    Tables,
    conform_to_schema,
    union_by_name,
)
from kerbside.warehouse.schema import BOOKINGS, STG_RIDES
from kerbside.warehouse.setup import import_tables, init_warehouse
from kerbside.warehouse.store import Table, Warehouse

VERSION_2 = (STG_RIDES, BOOKINGS)
VERSION_1 = tuple(Table(table.name, INPUT_COLUMNS[table.name]) for table in VERSION_2)

# Type widenings, besides wider decimals, under which Spark can still read existing files.
_WIDENINGS = {
    ("int", "bigint"),
    ("int", "double"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
}


def migrate(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Update the schemas of existing tables in a single commit.

    Columns may be added (null in existing rows) or widened. Any other change would break
    existing files or readers and raises ``ValueError``.
    """
    with warehouse.transaction() as txn:
        for table in tables:
            for name, old_type in txn.table(table.name).columns.items():
                new_type = table.columns.get(name)
                if new_type is None or not _is_compatible_type(new_type, old_type):
                    raise ValueError(
                        f"{table.name}.{name} cannot go from {old_type} to {new_type}"
                    )
            txn.redefine(table.name, table.columns)


def read_as(tables: Tables, name: str, columns: Columns) -> DataFrame:
    """Read a table with the given, possibly older, schema. Values that overflow become null."""
    df = tables.read(name)
    return df.select(
        *(F.col(column).try_cast(dtype) for column, dtype in columns.items())
    )


def warehouse_schema_migration(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Import version 1 tables, migrate them, load new deliveries, and summarize them per reader.

    Three readers are compared: one pinned to the pre-migration snapshot, and two that read the
    latest snapshot with schema versions 1 and 2.
    """
    dataset = Dataset(spark, folder)
    warehouse = Warehouse(spark, root)
    with warehouse.transaction() as txn:
        txn.create(*VERSION_1)
    import_tables(
        init_warehouse(spark, warehouse.root),
        dataset,
        ["stg_rides", "bookings"],
        copy=False,
    )
    before = warehouse.current()
    migrate(warehouse, VERSION_2)
    with Scratch(spark, "restored") as scratch:
        ingest_deliveries(
            warehouse,
            restore_deliveries(dataset.read("ride_file_lines"), scratch.new_path()),
        )
    after = warehouse.current()

    readers = {"pinned": (before, 1), "old": (after, 1), "new": (after, 2)}
    return union_by_name(
        conform_to_schema(
            read_as(snapshot, table.name, table.columns), STG_RIDES.columns
        ).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(reader).alias("reader"),
            F.lit(version).alias("schema_version"),
            F.lit(len(table.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            F.count("file_name").alias("rows_with_origin"),
            sum_or_zero("booking_value").alias("total_value"),
        )
        for reader, (snapshot, version) in readers.items()
        for table in (VERSION_1 if version == 1 else VERSION_2)
    )


def _is_compatible_type(new_ddl: str, old_ddl: str) -> bool:
    new_type = DataType.fromDDL(new_ddl)
    old_type = DataType.fromDDL(old_ddl)
    if isinstance(new_type, DecimalType) and isinstance(old_type, DecimalType):
        return (
            new_type.precision - old_type.precision
            >= new_type.scale - old_type.scale
            >= 0
        )
    return (
        new_type == old_type
        or (old_type.simpleString(), new_type.simpleString()) in _WIDENINGS
    )
