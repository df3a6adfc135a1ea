"""Customer profiles and monthly cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.measures import mean, safe_divide, sum_or_zero
from kerbside.warehouse.events import with_cancelled_by
from kerbside.warehouse.lookups import (
    completed_bookings,
    is_completed,
    with_lookup_names,
)
from kerbside.warehouse.schema import STATUS, VEHICLE
from kerbside.warehouse.store import Source, open_tables


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each customer's activity, cancellations, spend, rating and favourite vehicle type.

    All metrics use map-side partial aggregation. A customer's aggregation state holds one entry
    per day and per vehicle type, so it is bounded by the date range even for a hot key.
    """
    core = open_tables(spark, source)
    bookings = with_cancelled_by(
        core.read("bookings").filter("customer_id IS NOT NULL"), core
    )
    return (
        with_lookup_names(bookings, core, STATUS, VEHICLE)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("booking_count"),
            F.count_if(is_completed()).alias("completed_count"),
            F.count_if(F.col("cancelled_by") == "CUSTOMER").alias("own_cancellations"),
            sum_or_zero("booking_value").alias("total_spend"),
            mean("customer_rating").alias("avg_rating"),
            F.min("booking_date").alias("first_date"),
            F.max("booking_date").alias("last_date"),
            F.size(F.collect_set("booking_date")).cast("bigint").alias("active_days"),
            F.mode("vehicle_type_name", deterministic=True).alias("favourite_vehicle"),
        )
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue per cohort (month of first completed ride)."""
    rides = completed_bookings(open_tables(spark, source))
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    return (
        rides.filter("customer_id IS NOT NULL AND booking_date IS NOT NULL")
        .groupBy("customer_id", F.trunc("booking_date", "month").alias("month"))
        .agg(F.sum("booking_value").alias("spent"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_customers"),
            sum_or_zero("spent").alias("revenue"),
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention_rate"),
            "revenue",
        )
    )
