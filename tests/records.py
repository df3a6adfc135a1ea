"""Record builders for tests that define their input rows inline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.tables import INPUT_COLUMNS, Columns, literal_df

VALID_RECORD = {
    "file_name": "a.csv",
    "received_at": "2025-01-02 00:00:00",
    "booking_id": "B1",
    "booking_date": "2025-01-01",
    "booking_time": "10:30:00",
    "booking_status": "Completed",
    "customer_id": "C1",
    "vehicle_type": "Trike",
    "booking_value": "100",
    "ride_distance": "4.2",
}

CSV_HEADER = (
    "Booking ID,Customer ID,Vehicle Type,Booking Status,Date,Time,Booking Value"
)


def csv_line(booking_id: str, booking_value: object = 100) -> str:
    """Return a CSV line for a completed booking, in ``CSV_HEADER`` column order."""
    return f"{booking_id},C1,Trike,Completed,2025-01-01,10:30:00,{booking_value}"


def make_df(spark: SparkSession, schema: Columns, *rows: Mapping) -> DataFrame:
    """Build a DataFrame from rows keyed by column name. Omitted columns are null."""
    assert all(set(row) <= set(schema) for row in rows)
    return literal_df(
        spark, schema, ([row.get(name) for name in schema] for row in rows)
    )


def landed(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build ``raw_rides`` rows from ``VALID_RECORD`` with per-row overrides. Row IDs start at 1."""
    rows = (
        {**VALID_RECORD, "row_id": n, **overrides}
        for n, overrides in enumerate(changes, start=1)
    )
    return make_df(spark, INPUT_COLUMNS["raw_rides"], *rows)


def staged(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build ``stg_rides`` rows with ``ingestion_ts`` defaulting to consecutive days."""
    timestamped_rows = (
        {"ingestion_ts": f"2024-10-{n:02d}", **row}
        for n, row in enumerate(rows, start=1)
    )
    return make_df(spark, INPUT_COLUMNS["stg_rides"], *timestamped_rows)
