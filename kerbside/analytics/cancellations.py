"""Cancellation reports: reasons, wait times, lost revenue and rebookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.measures import mean, safe_divide, share_of_total
from kerbside.functions.moments import is_valid_time, epoch_seconds
from kerbside.operators.successors import find_successors
from kerbside.sources.tables import union_by_name
from kerbside.warehouse.events import with_cancelled_by
from kerbside.warehouse.lookups import (
    completed_bookings,
    is_completed,
    with_lookup_names,
)
from kerbside.warehouse.schema import CANCELLATION_REASON, PICKUP, STATUS, VEHICLE
from kerbside.warehouse.store import Source, open_tables

CANCELLATION_PARTIES = ("CUSTOMER", "DRIVER")


def cancellation_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with total cancellations and lost revenue at the mean completed fare."""
    core = open_tables(spark, source)
    dfs = [
        completed_bookings(core).select("booking_value"),
        core.read("cancellations").selectExpr("true AS is_cancellation"),
    ]
    return (
        union_by_name(dfs)
        .agg(
            F.count("is_cancellation").alias("total_cancellations"),
            F.zeroifnull(mean("booking_value")).alias("avg_completed_value"),
        )
        .selectExpr(
            "*", "total_cancellations * avg_completed_value AS estimated_lost_revenue"
        )
    )


def cancellation_reason_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Rank known cancellation reasons by count for each party, with percentage shares."""
    core = open_tables(spark, source)
    events = core.read("cancellations").filter(
        F.col("cancelled_by").isin(*CANCELLATION_PARTIES)
    )
    rank_window = Window.partitionBy("cancelled_by").orderBy(
        F.desc("cancellation_count"), "reason_description"
    )
    return (
        with_lookup_names(events, core, CANCELLATION_REASON, how="inner")
        .groupBy("cancelled_by", "reason_description")
        .agg(F.count("*").alias("cancellation_count"))
        .withColumn(
            "share_percent", share_of_total("cancellation_count", "cancelled_by")
        )
        .withColumn("sort_order", F.row_number().over(rank_window))
    )


def cancellation_by_wait(
    spark: SparkSession, source: Source, bin_minutes: int = 3, last_bin_start: int = 30
) -> DataFrame:
    """Aggregate cancellations and driver ratings by vehicle type and wait time bin."""
    core = open_tables(spark, source)
    bookings = with_cancelled_by(core.read("bookings").filter("avg_vtat >= 0"), core)
    bin_sql = f"int(least(bigint(avg_vtat) div {bin_minutes} * {bin_minutes}, {last_bin_start}))"
    party = F.col("cancelled_by")
    return (
        with_lookup_names(bookings, core, VEHICLE, how="inner")
        .groupBy("vehicle_type_name", F.expr(bin_sql).alias("wait_from"))
        .agg(
            F.count("*").alias("booking_count"),
            F.count_if(party == "CUSTOMER").alias("customer_cancelled"),
            F.count_if(party == "DRIVER").alias("driver_cancelled"),
            safe_divide(
                F.count_if(party.isin(*CANCELLATION_PARTIES)), F.count("*")
            ).alias("cancel_rate"),
            mean("driver_rating").alias("avg_driver_rating"),
        )
    )


def lost_revenue_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate revenue lost to cancellations per pickup location and vehicle type.

    Each cancellation is valued at its segment's mean completed fare, falling back to the vehicle
    type mean and then the overall mean. The ``basis`` column records which was used.
    """
    core = open_tables(spark, source)
    completed_fare = F.when(is_completed(), F.col("booking_value"))
    bookings = with_cancelled_by(core.read("bookings"), core)

    def mean_fare_over(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols)
        return safe_divide(F.sum("earned").over(window), F.sum("priced").over(window))

    return (
        with_lookup_names(bookings, core, STATUS, PICKUP, VEHICLE)
        .groupBy("pickup_name", "vehicle_type_name")
        .agg(
            F.count("cancelled_by").alias("cancellation_count"),
            F.sum(completed_fare).alias("earned"),
            F.count(completed_fare).alias("priced"),
        )
        .withColumn("overall", mean_fare_over())
        .withColumn("vehicle", mean_fare_over("vehicle_type_name"))
        .withColumn("segment", safe_divide("earned", "priced"))
        .filter("cancellation_count > 0")
        .dropna(subset=["pickup_name", "vehicle_type_name"])
        .selectExpr(
            "pickup_name AS location_name",
            "vehicle_type_name",
            "cancellation_count",
            "CASE WHEN segment IS NOT NULL THEN 'segment' WHEN vehicle IS NOT NULL THEN 'vehicle'"
            " ELSE 'overall' END AS basis",
            "coalesce(segment, vehicle, overall, 0D) AS avg_completed_value",
        )
        .selectExpr(
            "*", "cancellation_count * avg_completed_value AS estimated_lost_revenue"
        )
    )


def rebooking_after_cancellation(
    spark: SparkSession, source: Source, within_seconds: int = 1800
) -> DataFrame:
    """Match each cancellation to the customer's next booking from the same pickup location.

    Only bookings made within ``within_seconds`` of the cancelled booking count as rebookings.
    """
    core = open_tables(spark, source)
    join_keys = ["customer_id", "pickup_location_id"]
    bookings = (
        core.read("bookings")
        .dropna(subset=[*join_keys, "booking_date"])
        .filter(is_valid_time())
        .withColumn("second", epoch_seconds())
    )
    candidates = with_lookup_names(bookings, core, STATUS).withColumn(
        "completed", is_completed()
    )
    value_cols = ["booking_id", "completed", "booking_value"]
    rebookings = find_successors(
        candidates, join_keys, "second", within_seconds, value_cols
    )
    return (
        bookings.join(core.read("cancellations"), "booking_id")
        .join(rebookings, ["second", *join_keys], "left")
        .selectExpr(
            "booking_id",
            "cancelled_by",
            "next.booking_id AS rebooking_id",
            "next.second - second AS seconds_later",
            "next.completed IS TRUE AS recovered",
            "IF(next.completed, next.booking_value, NULL) AS recovered_value",
        )
    )
