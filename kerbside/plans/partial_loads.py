"""Standalone jobs that each run one staging-to-core transfer step and return its result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.plans.transfer import (
    insert_bookings,
    insert_cancellations,
    insert_customers,
    insert_incomplete_rides,
)
from kerbside.sources.tables import Dataset, union_by_name
from kerbside.warehouse.lookups import union_lookups, extend_lookups, with_lookup_names
from kerbside.warehouse.schema import (
    BOOKING_LOOKUPS,
    BOOKING_ROLES,
    CANCELLATION_REASON,
    INCOMPLETE_REASON,
    LOOKUPS,
    Lookup,
    LookupRole,
)
from kerbside.warehouse.setup import import_tables, init_warehouse
from kerbside.warehouse.store import Transaction, Warehouse


def load_lookups(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert new staged names into the six lookup tables and return every name with its id."""
    warehouse, staged = _init_warehouse_from_core(spark, folder, root, LOOKUPS)
    with warehouse.transaction() as txn:
        extend_lookups(txn, staged)
    existing = union_lookups(txn.base).withColumnRenamed("lookup_id", "existing_id")
    return (
        union_lookups(txn)
        .join(existing, ["lookup_table", "name"], "left")
        .selectExpr(
            "lookup_table",
            "name",
            "existing_id IS NULL AS is_new",
            "existing_id",
            "lookup_id",
        )
    )


def load_customers(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert new staged customers and return every customer with their first staging timestamp."""
    warehouse, staged = _init_warehouse_from_core(spark, folder, root, (), "customers")
    with warehouse.transaction() as txn:
        insert_customers(txn, staged)
    customer_sources = [
        txn.base.read("customers").withColumn("is_new", F.lit(False)),
        txn.added("customers").withColumn("is_new", F.lit(True)),
        staged.select("customer_id", "ingestion_ts").filter("customer_id IS NOT NULL"),
    ]
    return (
        union_by_name(customer_sources)
        .groupBy("customer_id")
        .agg(
            F.max("is_new").alias("is_new"),
            F.min("ingestion_ts").alias("first_staged_at"),
        )
    )


def load_bookings(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert staged bookings not yet in the core table and return them with their lookup names."""
    warehouse, staged = _init_warehouse_from_core(
        spark, folder, root, BOOKING_LOOKUPS, "bookings"
    )
    with warehouse.transaction() as txn:
        extend_lookups(txn, staged, BOOKING_LOOKUPS)
        insert_bookings(txn, staged)
    return with_lookup_names(txn.added("bookings"), txn, *BOOKING_ROLES).selectExpr(
        "booking_id",
        "booking_date",
        "booking_time",
        "customer_id",
        *(role.name_column for role in BOOKING_ROLES),
        "pickup_location_id",
        "drop_location_id",
        "CAST(avg_vtat AS DECIMAL(10, 2))",
        "CAST(avg_ctat AS DECIMAL(10, 2))",
        "booking_value",
        "CAST(ride_distance AS DECIMAL(10, 2))",
        "driver_rating",
        "customer_rating",
    )


def load_cancellations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert the cancellations derived from staging and return them with their reasons."""
    role = CANCELLATION_REASON
    warehouse, staged = _init_warehouse_from_core(
        spark, folder, root, [role.lookup], role.table
    )
    with warehouse.transaction() as txn:
        extend_lookups(txn, staged, [role.lookup])
        insert_cancellations(txn, staged)
    return _added_events(txn, role, "cancelled_by")


def load_incomplete_rides(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert the incomplete rides derived from staging and return them with their reasons."""
    role = INCOMPLETE_REASON
    warehouse, staged = _init_warehouse_from_core(
        spark, folder, root, [role.lookup], role.table
    )
    with warehouse.transaction() as txn:
        extend_lookups(txn, staged, [role.lookup])
        insert_incomplete_rides(txn, staged)
    return _added_events(txn, role)


def _added_events(txn: Transaction, role: LookupRole, *extra_columns: str) -> DataFrame:
    reasons = union_by_name(
        [
            txn.base.read(role.lookup.name).withColumn("new_reason", F.lit(False)),
            txn.added(role.lookup.name).withColumn("new_reason", F.lit(True)),
        ]
    )
    events = txn.added(role.table).join(reasons, "reason_id")
    return events.select(
        "booking_id", *extra_columns, "reason_description", "new_reason", "reason_id"
    )


def _init_warehouse_from_core(
    spark: SparkSession,
    folder: str,
    root: str | None,
    lookups: Sequence[Lookup],
    *table_names: str,
) -> tuple[Warehouse, DataFrame]:
    """Return a warehouse seeded with the given core tables of ``folder``, plus its staged rows."""
    dataset = Dataset(spark, folder)
    required_tables = [*(lookup.name for lookup in lookups), *table_names]
    return import_tables(
        init_warehouse(spark, root), dataset, required_tables, copy=False
    ), dataset.read("stg_rides")
