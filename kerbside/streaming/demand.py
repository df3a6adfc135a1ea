"""Streaming demand counts by hour and vehicle type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.moments import combine_date_time
from kerbside.operators.cleaning import clean
from kerbside.session import cached
from kerbside.sources.tables import Dataset
from kerbside.streaming.feeds import DEFAULT_NUM_BATCHES, replay
from kerbside.streaming.sink import AVAILABLE_NOW, Trigger, upsert_sums, apply_batches
from kerbside.streaming.state import SEEN_COUNT_COLUMN, first_seen_rows, with_key_counts
from kerbside.warehouse.store import Table, Transaction, Warehouse

_DELIVERY_COLUMNS = ("row_id", "file_name", "received_at")
_DEMAND_FIELDS = ("booking_id", "booking_date", "booking_time", "vehicle_type")
_DEMAND_EVENT_COLUMNS = ("booking_id", "hour_start", "vehicle_type")
HOURLY_DEMAND = Table(
    "hourly_demand",
    {
        "hour_start": "timestamp_ntz",
        "vehicle_type": "string",
        "booking_count": "bigint",
        "record_count": "bigint",
    },
)
LATE_RECORDS = Table(
    "late_records",
    {
        "row_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "booking_id": "string",
        "vehicle_type": "string",
        "booked_at": "timestamp_ntz",
    },
)


def start_hourly_demand(
    warehouse: Warehouse,
    records: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    allowed_hours: int = 72,
) -> StreamingQuery:
    """Count bookings by hour and vehicle type, routing late-arriving records to a separate table.

    Lateness depends only on a record's own timestamps, not on which micro-batch contains it.
    """
    hour_start = (
        "CAST(booking_date AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(booked_at))"
    )
    is_late = f"received_at > booked_at + INTERVAL {allowed_hours} HOURS"
    events = (
        clean(records, _DEMAND_FIELDS, keep=_DELIVERY_COLUMNS)
        .withColumn("booked_at", combine_date_time())
        .selectExpr(
            "*",
            f"{is_late} AS is_late",
            f"IF({is_late}, NULL, {hour_start}) AS hour_start",
        )
    )
    stream = with_key_counts(events, _DEMAND_EVENT_COLUMNS)
    tables = [HOURLY_DEMAND, LATE_RECORDS]
    return apply_batches(stream, warehouse, "demand", tables, _count_batch, trigger)


def stream_hourly_demand(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the raw records as a stream and return the final hourly demand counts."""
    warehouse = Warehouse(spark, root)
    records = (
        Dataset(spark, folder)
        .read("raw_rides")
        .select(*_DELIVERY_COLUMNS, *_DEMAND_FIELDS)
    )
    replay(warehouse, records, F.col("row_id"), start_hourly_demand, batches)
    return warehouse.read(HOURLY_DEMAND.name)


def _count_batch(change: Transaction, batch: DataFrame) -> None:
    with cached(batch):
        change.append(
            LATE_RECORDS.name, batch.filter("booking_id IS NOT NULL AND is_late")
        )
        on_time = batch.dropna(subset=["booking_id", "hour_start"]).select(
            *_DEMAND_EVENT_COLUMNS, SEEN_COUNT_COLUMN
        )
        bookings = first_seen_rows(on_time, _DEMAND_EVENT_COLUMNS).withColumn(
            "booking_count", F.lit(1)
        )
        records = on_time.filter(F.isnull(SEEN_COUNT_COLUMN)).withColumn(
            "record_count", F.lit(1)
        )
        upsert_sums(
            change, HOURLY_DEMAND, ["hour_start", "vehicle_type"], bookings, records
        )
