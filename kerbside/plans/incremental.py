"""Incremental loads: upserts, change data capture and late-arriving rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.measures import sum_or_zero
from kerbside.functions.moments import timestamp_literal
from kerbside.functions.text import names_where
from kerbside.operators.cleaning import clean
from kerbside.operators.dedup import keep_last, semi_join_on_key
from kerbside.operators.history import build_version_history
from kerbside.operators.skew import salted_join
from kerbside.plans.transfer import (
    BOOKING_VALUE_COLUMNS,
    to_booking_facts,
    booking_versions,
    insert_customers,
)
from kerbside.session import run_concurrently
from kerbside.sources.tables import Dataset, union_by_name
from kerbside.warehouse.lookups import extend_lookups, with_lookup_names
from kerbside.warehouse.schema import (
    BOOKING_LOOKUPS,
    BOOKING_ROLES,
    STG_RIDES,
    arrival_order,
)
from kerbside.warehouse.setup import import_tables, init_warehouse
from kerbside.warehouse.store import Source, Transaction, Warehouse, open_tables

TRACKED_COLUMNS = ("booking_status", "booking_value", "ride_distance", "payment_method")
STAGING_BY_DAY = replace(STG_RIDES, divided_by="booking_date")


def merge_bookings(txn: Transaction, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest staged version of each booking.

    Only month partitions containing a replaced row are rewritten. Returns the merged table as
    two DataFrames: the upserted bookings and the untouched ones.
    """
    existing_parts = txn.table("bookings").parts

    def append_latest_bookings() -> None:
        extend_lookups(txn, staged, BOOKING_LOOKUPS)
        latest = keep_last(
            booking_versions(staged), ["booking_id"], arrival_order(staged)
        )
        txn.append("bookings", to_booking_facts(latest, txn))

    run_concurrently(
        txn.spark, [append_latest_bookings, lambda: insert_customers(txn, staged)]
    )
    new_parts = txn.table("bookings").parts[len(existing_parts) :]
    upserted = txn.read_parts("bookings", new_parts)
    txn.remove("bookings", upserted.select("booking_id"), among=existing_parts)
    remaining_parts = [
        part for part in txn.table("bookings").parts if part not in new_parts
    ]
    return upserted, txn.read_parts("bookings", remaining_parts)


def upsert_bookings(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge staging into the fact table and return every booking with its merge ``action``."""
    dataset = Dataset(spark, folder)
    warehouse = import_tables(
        init_warehouse(spark, root), dataset, ["bookings", "customers"]
    )
    import_tables(
        warehouse, dataset, [lookup.name for lookup in BOOKING_LOOKUPS], copy=False
    )
    with warehouse.transaction() as txn:
        upserted, untouched = merge_bookings(txn, dataset.read("stg_rides"))

    def join_lookups(bookings: DataFrame) -> DataFrame:
        return with_lookup_names(bookings, txn, *BOOKING_ROLES)

    values_sql = f"struct({', '.join(BOOKING_VALUE_COLUMNS)})"
    replaced = join_lookups(
        semi_join_on_key(txn.base.read("bookings"), upserted, "booking_id")
    )
    action_sql = f"IF(stored IS NULL, 'inserted', IF(stored <=> {values_sql}, 'unchanged', 'updated'))"
    classified = (
        join_lookups(upserted)
        .join(
            replaced.selectExpr("booking_id", f"{values_sql} AS stored"),
            "booking_id",
            "left",
        )
        .withColumn("action", F.expr(action_sql))
    )
    return union_by_name(
        [classified, join_lookups(untouched).withColumn("action", F.lit("unchanged"))]
    ).selectExpr(
        "booking_id",
        "action",
        "booking_date",
        "customer_id",
        "status_name",
        "vehicle_type_name",
        "pickup_name",
        "booking_value",
        "CAST(ride_distance AS DECIMAL(10, 2))",
    )


def booking_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booking's staged version history with changed columns and validity intervals."""
    staged = (
        open_tables(spark, source).read("stg_rides").filter("booking_id IS NOT NULL")
    )
    changed_columns_sql = names_where(
        (name, f"version_no > 1 AND NOT now.{name} <=> before.{name}")
        for name in TRACKED_COLUMNS
    )
    return build_version_history(
        staged, "booking_id", arrival_order(staged), TRACKED_COLUMNS
    ).selectExpr(
        "booking_id",
        "CAST(version_no AS INT)",
        "IF(version_no = 1, 'insert', 'update') AS change_kind",
        f"{changed_columns_sql} AS changed_columns",
        "valid_from",
        "valid_to",
        "now.*",
    )


def skip_already_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Classify raw records as new, duplicate, already staged, already in core, or missing an id."""
    dataset = Dataset(spark, folder)
    incoming = clean(dataset.read("raw_rides"), ["booking_id"], keep=["row_id"])
    booking_sources = [
        incoming,
        dataset.read("stg_rides").select("booking_id", "ingestion_ts"),
        dataset.read("bookings").selectExpr("booking_id", "true AS in_core"),
    ]
    per_booking = (
        union_by_name(booking_sources)
        .groupBy("booking_id")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.min("ingestion_ts").alias("first_staged_at"),
            F.max("in_core").alias("in_core"),
        )
        .filter("first_row_id IS NOT NULL")
    )
    return salted_join(
        incoming, per_booking, ["booking_id"], spread_by=["row_id"]
    ).selectExpr(
        "row_id",
        "booking_id",
        "CASE WHEN booking_id IS NULL THEN 'no_id' WHEN in_core THEN 'in_core'"
        " WHEN first_staged_at IS NOT NULL THEN 'in_staging'"
        " WHEN row_id > first_row_id THEN 'repeat' ELSE 'new' END AS state",
        "first_staged_at",
    )


def append_once(
    warehouse: Warehouse, table: str, load_name: str, df: DataFrame
) -> bool:
    """Append a named load idempotently and return whether it was new. No files are rewritten."""
    with warehouse.transaction() as txn:
        is_new = f"load:{load_name}" not in txn.table(table).marks
        if is_new:
            txn.append(table, df)
            txn.mark(table, f"load:{load_name}", txn.version + 1)
    return is_new


def staging_by_day(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cutoff: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Write staging partitioned by booking date and summarize each partition.

    Rows staged before ``cutoff`` are loaded first. The rest, including late-arriving rows, follow
    in a second load, which is submitted twice to simulate a retry after a failure.
    """
    staged = Dataset(spark, folder).read("stg_rides")
    is_second_load = F.col("ingestion_ts") >= timestamp_literal(cutoff)
    warehouse = Warehouse(spark, root)
    with warehouse.transaction() as txn:
        txn.create(STAGING_BY_DAY)
    append_once(
        warehouse, "stg_rides", f"before {cutoff}", staged.filter(~is_second_load)
    )
    for _ in range(2):
        append_once(
            warehouse, "stg_rides", f"from {cutoff}", staged.filter(is_second_load)
        )
    return (
        warehouse.read("stg_rides")
        .groupBy("booking_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_second_load).alias("second_round_rows"),
            F.count_distinct("booking_id").alias("distinct_bookings"),
            sum_or_zero("booking_value").alias("value_sum"),
            F.max("ingestion_ts").alias("last_load"),
        )
    )
