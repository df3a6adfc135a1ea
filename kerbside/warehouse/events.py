"""Join bookings to their events. Both sides are unique per booking, so the joins have no skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.sources.tables import Tables
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import CANCELLATION_REASON, INCOMPLETE_REASON


def with_cancelled_by(bookings: DataFrame, core: Tables) -> DataFrame:
    """Add ``cancelled_by``, which is null for bookings that were not cancelled."""
    events = core.read("cancellations").select("booking_id", "cancelled_by")
    return bookings.join(events, "booking_id", "left")


def with_events(bookings: DataFrame, core: Tables, reasons: bool = False) -> DataFrame:
    """Add ``cancelled_by`` and ``is_incomplete``, and optionally the reason for each event."""
    cancelled = core.read("cancellations")
    incomplete = core.read("incomplete_rides").withColumn("is_incomplete", F.lit(True))
    if reasons:
        cancelled = with_lookup_names(cancelled, core, CANCELLATION_REASON)
        cancelled = cancelled.withColumnRenamed(
            "reason_description", "cancellation_reason"
        )
        incomplete = with_lookup_names(incomplete, core, INCOMPLETE_REASON)
        incomplete = incomplete.withColumnRenamed(
            "reason_description", "incomplete_reason"
        )
    return (
        bookings.join(cancelled.drop("reason_id"), "booking_id", "left")
        .join(incomplete.drop("reason_id"), "booking_id", "left")
        .withColumn("is_incomplete", F.isnotnull("is_incomplete"))
    )
