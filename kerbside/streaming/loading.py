"""Incremental streaming loads into the staging and core tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.moments import period_index, utc_now
from kerbside.operators.dedup import anti_join_on_key
from kerbside.operators.sifting import cleaned_or_rejected
from kerbside.plans.ingest import route_rows
from kerbside.plans.transfer import PRIMARY_KEYS, insert_staged, get_incoming_keys
from kerbside.sources.storage import Scratch
from kerbside.sources.tables import Dataset, union_by_name
from kerbside.streaming.feeds import DEFAULT_NUM_BATCHES, replay, watch_folder
from kerbside.streaming.sink import AVAILABLE_NOW, Trigger, apply_batches
from kerbside.streaming.state import SEEN_COUNT_COLUMN, first_seen_rows, with_key_counts
from kerbside.warehouse.events import with_events
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import (
    CORE_TABLES,
    PICKUP,
    STATUS,
    STG_REJECTS,
    STG_RIDES,
    VEHICLE,
)
from kerbside.warehouse.setup import import_tables, init_warehouse
from kerbside.warehouse.store import Table, Transaction, Warehouse

_CORE_KEY_SCHEMA = {"table_name": "string", "key": "string"}
# Core keys not inserted by the transfer stream: those predating it, and those other jobs add later.
INITIAL_KEYS = Table("transfer_initial_keys", _CORE_KEY_SCHEMA)
EXTERNAL_KEYS = Table("transfer_keys_of_other_jobs", _CORE_KEY_SCHEMA)


def start_staging(
    warehouse: Warehouse, records: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Stage the first valid record for each booking in a stream of raw records."""

    def stage_batch(change: Transaction, batch: DataFrame) -> None:
        new_rows = first_seen_rows(batch, ["valid_id", "rejected_row"], ["row_id"])
        change.append_routed(
            ["stg_rides", "stg_rejects"], route_rows(new_rows, utc_now())
        )

    # Each rejected row forms its own group with no key count, so deduplication never drops it.
    validated = cleaned_or_rejected(records).selectExpr(
        "*",
        "IF(reject_reason IS NULL, booking_id, NULL) AS valid_id",
        "IF(reject_reason IS NULL, NULL, row_id) AS rejected_row",
    )
    stream = with_key_counts(validated, ["valid_id"])
    tables = [STG_RIDES, STG_REJECTS]
    return apply_batches(stream, warehouse, "staging", tables, stage_batch, trigger)


def start_transfer(
    warehouse: Warehouse, staged: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Insert new rows into the core tables from a stream of staged loads arriving in write order.

    The state store is seeded with the existing core keys on the first start. After that, a batch
    reads only the keys added by other jobs. Keys deleted from the core still count as seen.
    """
    with warehouse.transaction() as setup_txn:
        setup_txn.create(*CORE_TABLES, INITIAL_KEYS, EXTERNAL_KEYS)
        if not setup_txn.position(INITIAL_KEYS.name):
            setup_txn.replace(
                INITIAL_KEYS.name,
                union_by_name(
                    _read_keys_after(setup_txn, name) for name in PRIMARY_KEYS
                ),
            )
            _update_bookmarks(setup_txn)
    seed_path = f"{warehouse.root}/{setup_txn.position(INITIAL_KEYS.name)}"
    keys = union_by_name(
        [
            get_incoming_keys(staged),
            watch_folder(warehouse.spark, seed_path, _CORE_KEY_SCHEMA),
        ]
    )
    stream = union_by_name(
        [
            staged,
            keys.groupBy(*_CORE_KEY_SCHEMA).agg(F.count("*").alias(SEEN_COUNT_COLUMN)),
        ]
    )
    return apply_batches(stream, warehouse, "transfer", (), _transfer_batch, trigger)


def stream_ingest_rides(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the raw records into staging and return the staged bookings."""
    warehouse = init_warehouse(spark, root)
    records = Dataset(spark, folder).read_for_parsing("raw_rides")
    replay(warehouse, records, F.col("row_id"), start_staging, batches)
    return warehouse.read("stg_rides").select(
        "booking_id",
        "row_id",
        "booking_date",
        "booking_time",
        "booking_status",
        "customer_id",
        "vehicle_type",
        "pickup_location",
        "booking_value",
        "ride_distance",
    )


def stream_stage_to_core(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the staged loads into a copy of the core tables and return the new bookings."""
    dataset = Dataset(spark, folder)
    warehouse = import_tables(init_warehouse(spark, root), dataset)
    ingestion_period = period_index("ingestion_ts")
    replay(
        warehouse, dataset.read("stg_rides"), ingestion_period, start_transfer, batches
    )
    core = warehouse.current()
    new_bookings = anti_join_on_key(
        core.read("bookings"), dataset.read("bookings"), "booking_id"
    )
    return with_lookup_names(
        with_events(new_bookings, core), core, STATUS, VEHICLE, PICKUP
    ).select(
        "booking_id",
        "booking_date",
        "customer_id",
        "status_name",
        "vehicle_type_name",
        "pickup_name",
        "booking_value",
        "cancelled_by",
        "is_incomplete",
    )


def _transfer_batch(change: Transaction, batch: DataFrame) -> None:
    bookmarks = change.table(EXTERNAL_KEYS.name).marks
    if changed_tables := [
        name
        for name in PRIMARY_KEYS
        if change.position(name) not in (None, bookmarks[name])
    ]:
        change.append(
            EXTERNAL_KEYS.name,
            union_by_name(
                _read_keys_after(change, t, bookmarks[t]) for t in changed_tables
            ),
        )
    with Scratch(change.spark, "batch") as scratch:
        batch = scratch.materialize(batch)
        staged = batch.filter(F.isnull(SEEN_COUNT_COLUMN))
        batch_counts = get_incoming_keys(staged).groupBy(*_CORE_KEY_SCHEMA).count()
        seen_keys = (
            batch.join(batch_counts, [*_CORE_KEY_SCHEMA])
            .filter(f"{SEEN_COUNT_COLUMN} > count")
            .select(*_CORE_KEY_SCHEMA)
        )
        existing_keys = union_by_name(
            [scratch.materialize(seen_keys), change.read(EXTERNAL_KEYS.name)]
        )

        def get_existing_keys(name: str) -> DataFrame:
            return existing_keys.filter(F.col("table_name") == name).select(
                F.col("key").alias(PRIMARY_KEYS[name])
            )

        insert_staged(change, staged, customer_first=False, stored=get_existing_keys)
    _update_bookmarks(change)


def _read_keys_after(
    change: Transaction, name: str, position: str | None = None
) -> DataFrame:
    return change.read(name, position).selectExpr(
        f"'{name}' AS table_name", f"{PRIMARY_KEYS[name]} AS key"
    )


def _update_bookmarks(change: Transaction) -> None:
    for name in PRIMARY_KEYS:
        change.mark(EXTERNAL_KEYS.name, name, change.position(name) or "")
