"""Cost reports for incomplete rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.measures import safe_divide, share_of_total, sum_or_zero
from kerbside.sources.tables import Tables, union_by_name
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import INCOMPLETE_REASON
from kerbside.warehouse.store import Source, open_tables


def incomplete_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the count, total cost and average cost of incomplete rides.

    Rides without a booking value still count towards the average's denominator.
    """
    return (
        _union_events_and_booking_values(open_tables(spark, source))
        .agg(
            F.count("is_ride").alias("total_incomplete"),
            sum_or_zero("booking_value").alias("incomplete_cost"),
        )
        .withColumn(
            "avg_incomplete_value", safe_divide("incomplete_cost", "total_incomplete")
        )
    )


def incomplete_cost_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate incomplete rides and cost by reason. Null and unknown reasons form one group."""
    core = open_tables(spark, source)
    return (
        with_lookup_names(
            _union_events_and_booking_values(core), core, INCOMPLETE_REASON
        )
        .groupBy("reason_description")
        .agg(
            F.count("is_ride").alias("ride_count"),
            sum_or_zero("booking_value").alias("total_cost"),
        )
        .withColumn("avg_value", safe_divide("total_cost", "ride_count"))
        .withColumn("share_percent", share_of_total("ride_count"))
    )


def _union_events_and_booking_values(core: Tables) -> DataFrame:
    """Return one row per event, plus a row with its booking value if the booking exists.

    Unlike an outer join, the inner join can use the much smaller events table as the build side.
    """
    events = core.read("incomplete_rides")
    values = events.join(core.read("bookings"), "booking_id").select(
        "reason_id", "booking_value"
    )
    return union_by_name([events.selectExpr("reason_id", "true AS is_ride"), values])
