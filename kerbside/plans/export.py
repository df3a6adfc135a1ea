"""Denormalized export of the core tables, so that downstream tools need no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.moments import combine_date_time
from kerbside.warehouse.events import with_events
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import BOOKING_ROLES
from kerbside.warehouse.store import Source, Warehouse, open_tables


def export_bookings_wide(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Overwrite ``bookings_wide`` with one row per booking, partitioned by booking month."""
    core = open_tables(spark, source)
    bookings = with_events(core.read("bookings"), core, reasons=True)
    denormalized = with_lookup_names(bookings, core, *BOOKING_ROLES).select(
        "booking_id",
        "booking_date",
        combine_date_time().alias("booked_at"),
        "customer_id",
        *(role.name_column for role in BOOKING_ROLES),
        "booking_value",
        "ride_distance",
        "cancelled_by",
        "cancellation_reason",
        "is_incomplete",
        "incomplete_reason",
        F.trunc("booking_date", "month").alias("booking_month"),
    )
    exported = Warehouse(spark, root).save(
        "bookings_wide", denormalized, divided_by="booking_month"
    )
    return exported.drop("booking_month")
