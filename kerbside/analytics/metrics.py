"""Correlations between fare, distance, wait time, trip time and rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.correlation import compute_correlations
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import VEHICLE
from kerbside.warehouse.store import Source, open_tables

METRICS = ("booking_value", "ride_distance", "avg_vtat", "avg_ctat", "customer_rating")


def metric_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation matrix of the five metrics, excluding nulls pairwise."""
    return compute_correlations(open_tables(spark, source).read("bookings"), METRICS)


def metric_correlations_by_vehicle(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation matrix per vehicle type in a single pass over the bookings."""
    core = open_tables(spark, source)
    bookings = with_lookup_names(core.read("bookings"), core, VEHICLE, how="inner")
    return compute_correlations(bookings, METRICS, ["vehicle_type_name"])
