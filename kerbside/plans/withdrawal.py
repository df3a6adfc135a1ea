"""Roll back bad loads from staging and the core tables, as if they had never been ingested."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.text import literal
from kerbside.operators.dedup import semi_join_on_key
from kerbside.plans.transfer import (
    PRIMARY_KEYS,
    TRANSFER_BOOKMARK,
    insert_customers,
    insert_staged,
    build_existing_key_lookup,
    transfer,
)
from kerbside.session import run_concurrently
from kerbside.sources.storage import Scratch
from kerbside.sources.tables import Dataset, union_by_name
from kerbside.warehouse.schema import STG_RIDES
from kerbside.warehouse.setup import import_tables, loaded_parts, init_warehouse
from kerbside.warehouse.store import (
    ConcurrentModificationError,
    Table,
    Transaction,
    Warehouse,
)

WITHDRAWN_RIDES = Table("withdrawn_rides", STG_RIDES.columns)
WITHDRAWAL_CHANGES = Table(
    "withdrawal_changes",
    {
        **dict.fromkeys(("table_name", "row_key", "action"), "string"),
        **dict.fromkeys(("value_before", "value_after"), "decimal(12,2)"),
    },
)


def withdraw(warehouse: Warehouse, loads_df: DataFrame) -> DataFrame:
    """Roll back the loads identified by ``ingestion_ts`` in ``loads_df`` in a single commit.

    Their rows move from staging to ``withdrawn_rides``. Affected bookings, events and customers are
    rebuilt from the remaining staged rows; imported rows and lookup tables are never modified.
    Returns the deleted or replaced core rows, which are also recorded in ``withdrawal_changes``.
    """
    staging_snapshot = transfer(warehouse).base.table("stg_rides")
    with warehouse.transaction() as txn:
        if txn.table("stg_rides") != staging_snapshot:
            raise ConcurrentModificationError("stg_rides was changed by another job")
        txn.create(WITHDRAWN_RIDES, WITHDRAWAL_CHANGES)
        withdrawn_df = txn.remove(
            "stg_rides", loads_df.select("ingestion_ts").distinct()
        )
        if txn.table("stg_rides") != staging_snapshot:
            txn.append(WITHDRAWN_RIDES.name, withdrawn_df)
            _rebuild_affected_rows(txn, txn.added(WITHDRAWN_RIDES.name))
            txn.mark("bookings", TRANSFER_BOOKMARK, txn.position("stg_rides") or "")
    return txn.added(WITHDRAWAL_CHANGES.name)


def withdraw_staged_loads(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    first_day: date = date(2024, 10, 14),
    last_day: date = date(2024, 10, 27),
) -> DataFrame:
    """Transfer staging into a copy of the core, roll back a date range, and return the changes."""
    dataset = Dataset(spark, folder)
    warehouse = import_tables(
        import_tables(init_warehouse(spark, root), dataset), dataset, ["stg_rides"]
    )
    in_range = F.col("ingestion_ts").cast("date").between(first_day, last_day)
    withdraw(warehouse, dataset.read("stg_rides").filter(in_range))
    return warehouse.read(WITHDRAWAL_CHANGES.name)


def _rebuild_affected_rows(txn: Transaction, withdrawn_df: DataFrame) -> None:
    """Delete loaded core rows with keys in ``withdrawn_df`` and rebuild from remaining staged rows."""

    def delete_affected_rows(name: str) -> DataFrame:
        keys_df = withdrawn_df.select(PRIMARY_KEYS[name]).distinct()
        return txn.remove(name, keys_df, loaded_parts(txn, name))

    deleted_dfs = run_concurrently(
        txn.spark, [partial(delete_affected_rows, name) for name in PRIMARY_KEYS]
    )
    end_positions = {name: txn.position(name) for name in PRIMARY_KEYS}
    staged_df = txn.read("stg_rides")
    with Scratch(txn.spark, "withdrawal") as scratch:
        rides_df = scratch.materialize(
            semi_join_on_key(staged_df, withdrawn_df, "booking_id")
        )
        insert_staged(txn, rides_df, stored=build_existing_key_lookup(txn, rides_df))
    customers_df = semi_join_on_key(
        staged_df.select("customer_id").distinct(), withdrawn_df, "customer_id"
    )
    insert_customers(txn, customers_df, build_existing_key_lookup(txn, withdrawn_df))

    diff_dfs = (
        _diff_table(name, before, txn.read(name, after=end_positions[name]))
        for name, before in zip(PRIMARY_KEYS, deleted_dfs, strict=True)
    )
    txn.append(WITHDRAWAL_CHANGES.name, union_by_name(diff_dfs))


def _diff_table(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    value_expr = "booking_value" if name == "bookings" else "NULL"
    old_df, new_df = (
        df.selectExpr(
            f"{PRIMARY_KEYS[name]} AS row_key",
            f"struct(*) AS {side}",
            f"{value_expr} value_{side}",
        )
        for side, df in (("before", before), ("after", after))
    )
    return (
        old_df.join(new_df, "row_key", "left")
        .filter("NOT before <=> after")
        .selectExpr(
            f"{literal(name)} AS table_name",
            "IF(after IS NULL, 'deleted', 'replaced') AS action",
            "* EXCEPT (before, after)",
        )
    )
