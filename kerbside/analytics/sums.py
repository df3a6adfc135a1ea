"""Booking counts and fare totals, pre-aggregated in a single scan and shared across reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.sources.tables import Tables

# Only the two lowest-cardinality keys share a grouping set, which keeps the aggregates much smaller
# than the bookings table.
_GROUPING_SETS = (
    ("status_id", "vehicle_type_id"),
    ("pickup_location_id",),
    ("booking_date",),
    ("ride_distance",),
)


def aggregate_bookings(core: Tables) -> DataFrame:
    """Aggregate ``rides`` and ``booking_value`` by status, vehicle, pickup, date and distance.

    ``by_<key>`` flags the rows grouped by that key, since the key's value may itself be null.
    """
    keys = [key for grouping_set in _GROUPING_SETS for key in grouping_set]
    return (
        core.read("bookings")
        .groupingSets(_GROUPING_SETS, *keys)
        .agg(
            F.count("*").alias("rides"),
            F.sum("booking_value").alias("booking_value"),
            *((F.grouping(key) == 0).alias(f"by_{key}") for key in keys),
        )
    )


def get_ride_totals_by(
    core: Tables, sums: DataFrame | None, key: str = "status_id"
) -> DataFrame:
    """Return rows of ``key``, ``rides`` and ``booking_value`` that count each booking exactly once.

    Read from ``sums``, the materialized output of ``aggregate_bookings``, if provided. Otherwise,
    return one row per booking.
    """
    if sums is None:
        return core.read("bookings").selectExpr(key, "1L AS rides", "booking_value")
    return sums.filter(f"by_{key}").select(key, "rides", "booking_value")
