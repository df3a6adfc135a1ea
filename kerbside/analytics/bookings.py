"""Booking counts: overall, by status and by distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.analytics.sums import get_ride_totals_by
from kerbside.functions.measures import exact_total, mean, share_of_total
from kerbside.sources.tables import union_by_name
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import STATUS, VEHICLE
from kerbside.warehouse.store import Source, open_tables

# Distance bucket edges in km and their labels. Lower bounds are inclusive, upper bounds exclusive.
DISTANCE_EDGES = (0, 5, 10, 20, 50, 100, 500)
DISTANCE_LABELS = ("0-5", "5-10", "10-20", "20-50", "50-100", "100+")


def booking_totals(
    spark: SparkSession, source: Source, sums: DataFrame | None = None
) -> DataFrame:
    """Return a single row with the total booking count."""
    totals = get_ride_totals_by(open_tables(spark, source), sums)
    return totals.agg(exact_total("rides").alias("total_bookings"))


def booking_status_distribution(
    spark: SparkSession, source: Source, sums: DataFrame | None = None
) -> DataFrame:
    """Rank known statuses by booking count. Percentage shares exclude unknown statuses."""
    core = open_tables(spark, source)
    rank_window = Window.orderBy(F.desc("booking_count"), "status_name")
    return (
        with_lookup_names(
            get_ride_totals_by(core, sums, STATUS.id_column), core, STATUS
        )
        .groupBy("status_name")
        .agg(exact_total("rides").alias("booking_count"))
        .withColumn("total_bookings", F.sum("booking_count").over(Window.partitionBy()))
        .filter("status_name IS NOT NULL")
        .select(
            "status_name",
            "booking_count",
            share_of_total("booking_count").alias("share_percent"),
            "total_bookings",
            F.row_number().over(rank_window).alias("sort_order"),
        )
    )


def distance_buckets(
    spark: SparkSession, source: Source, sums: DataFrame | None = None
) -> DataFrame:
    """Count rides per non-empty distance bucket, with each bucket's share of bucketed rides."""
    return (
        _with_distance_bucket(
            get_ride_totals_by(open_tables(spark, source), sums, "ride_distance")
        )
        .groupBy("bucket_no")
        .agg(exact_total("rides").alias("ride_count"))
        .select(
            F.concat(_bucket_label(), F.lit("km")).alias("distance_bucket"),
            "bucket_no",
            "ride_count",
            share_of_total("ride_count").alias("share_percent"),
        )
    )


def distance_buckets_by_vehicle(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ride count and mean fare for every vehicle type and distance bucket, even empty."""
    core = open_tables(spark, source)
    rides = with_lookup_names(
        _with_distance_bucket(core.read("bookings")), core, VEHICLE, how="inner"
    )
    all_buckets = core.read("vehicle_types").selectExpr(
        "vehicle_type_name",
        f"explode(sequence(1, {len(DISTANCE_LABELS)})) AS bucket_no",
    )
    return (
        union_by_name([rides, all_buckets])
        .groupBy("vehicle_type_name", "bucket_no")
        .agg(
            F.count("ride_distance").alias("ride_count"),
            mean("booking_value").alias("avg_value"),
        )
        .select(
            "vehicle_type_name",
            _bucket_label().alias("distance_bucket"),
            "bucket_no",
            "ride_count",
            "avg_value",
        )
    )


def _with_distance_bucket(bookings: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN ride_distance < {upper_bound} THEN {bucket_no}"
        for bucket_no, upper_bound in enumerate(DISTANCE_EDGES[1:], start=1)
    )
    in_range = (
        f"ride_distance >= {DISTANCE_EDGES[0]} AND ride_distance < {DISTANCE_EDGES[-1]}"
    )
    return bookings.filter(in_range).selectExpr(
        "*", f"CASE {when_clauses} END AS bucket_no"
    )


def _bucket_label() -> Column:
    return F.element_at(F.lit(list(DISTANCE_LABELS)), F.col("bucket_no"))
