"""Revenue reports by period, vehicle type, location and payment method, plus fare outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.analytics.sums import get_ride_totals_by
from kerbside.functions.measures import (
    exact_total,
    percent,
    safe_divide,
    share_of_total,
    sum_or_zero,
)
from kerbside.operators.quantiles import quartile, rank_values
from kerbside.sources.storage import materialize
from kerbside.sources.tables import Tables
from kerbside.warehouse.lookups import completed_bookings, with_lookup_names
from kerbside.warehouse.schema import PAYMENT, PICKUP, VEHICLE, LookupRole
from kerbside.warehouse.store import Source, open_tables

# 52 weeks, so that year-over-year comparisons fall on the same weekday.
_YOY_LAG_DAYS = 364


def revenue_totals(
    spark: SparkSession, source: Source, sums: DataFrame | None = None
) -> DataFrame:
    """Return the total revenue of all bookings as a single row."""
    totals_df = get_ride_totals_by(open_tables(spark, source), sums)
    return totals_df.agg(sum_or_zero("booking_value").alias("total_revenue"))


def revenue_by_month(
    spark: SparkSession, source: Source, sums: DataFrame | None = None
) -> DataFrame:
    """Return revenue by calendar month across all years, with null dates sorted last."""
    return (
        get_ride_totals_by(open_tables(spark, source), sums, "booking_date")
        .groupBy(F.month("booking_date").alias("month_no"))
        .agg(sum_or_zero("booking_value").alias("revenue"))
        .selectExpr(
            "month_no",
            "date_format(make_date(2000, month_no, 1), 'MMMM') month_name",
            "revenue",
        )
        .orderBy(F.asc_nulls_last("month_no"))
    )


def revenue_by_vehicle_type(
    spark: SparkSession, source: Source, sums: DataFrame | None = None
) -> DataFrame:
    """Rank vehicle types by descending revenue, with ride counts. Null revenue sorts first."""
    return _rank_locations_by_revenue(open_tables(spark, source), sums, VEHICLE)


def top_pickup_locations(
    spark: SparkSession, source: Source, places: int = 25, sums: DataFrame | None = None
) -> DataFrame:
    """Return the top ``places`` pickup locations, ranked as in ``revenue_by_vehicle_type``."""
    ranked_df = _rank_locations_by_revenue(
        open_tables(spark, source), sums, PICKUP, places
    )
    return ranked_df.withColumnRenamed(PICKUP.name_column, "location_name")


def payment_mix_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment method's monthly revenue share and month-over-month growth."""
    core = open_tables(spark, source)
    paid_df = core.read("bookings").filter(
        "booking_date IS NOT NULL AND booking_value IS NOT NULL"
    )
    prev_month_window = (
        Window.partitionBy("method_name")
        .orderBy(F.year("month_start") * 12 + F.month("month_start"))
        .rangeBetween(-1, -1)
    )
    return (
        with_lookup_names(paid_df, core, PAYMENT)
        .groupBy(F.trunc("booking_date", "month").alias("month_start"), "method_name")
        .agg(F.count("*").alias("paid_rides"), F.sum("booking_value").alias("earned"))
        .withColumn("previous", F.max("earned").over(prev_month_window))
        .select(
            "month_start",
            "method_name",
            "paid_rides",
            F.col("earned").cast("double").alias("revenue"),
            share_of_total("earned", "month_start").alias("share_percent"),
            F.col("previous").cast("double").alias("previous_revenue"),
            percent(F.col("earned") - F.col("previous"), "previous").alias(
                "growth_percent"
            ),
        )
    )


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily revenue by vehicle type with 7-day average, YTD and prior-year values."""
    core = open_tables(spark, source)
    dated_df = core.read("bookings").filter("booking_date IS NOT NULL")
    date_window = Window.partitionBy("vehicle_type_name").orderBy("booking_date")
    window_7d = date_window.rowsBetween(-6, 0)
    next_date = F.lead("day").over(
        Window.partitionBy("vehicle_type_name").orderBy("day")
    )
    year_window = Window.partitionBy("vehicle_type_name", F.year("booking_date"))
    return (
        with_lookup_names(dated_df, core, VEHICLE, how="inner")
        .groupBy("vehicle_type_name", F.col("booking_date").alias("day"))
        .agg(
            F.count("*").alias("bookings"), exact_total("booking_value").alias("earned")
        )
        .withColumn("gap_end", F.coalesce(F.date_sub(next_date, 1), "day"))
        .withColumn("booking_date", F.explode(F.sequence("day", "gap_end")))
        .selectExpr(
            "vehicle_type_name",
            "booking_date",
            "IF(booking_date = day, bookings, 0) AS booking_count",
            "IF(booking_date = day, earned, 0) AS earned",
        )
        .withColumns(
            {
                "revenue": F.col("earned").cast("double"),
                "avg_7_days": safe_divide(
                    F.sum("earned").over(window_7d), F.count("*").over(window_7d)
                ),
                "year_to_date": F.sum("earned")
                .over(year_window.orderBy("booking_date"))
                .cast("double"),
                "revenue_year_before": F.lag("earned", _YOY_LAG_DAYS)
                .over(date_window)
                .cast("double"),
            }
        )
        .drop("earned")
    )


def fare_outliers(
    spark: SparkSession, source: Source, min_peers: int = 10, spreads: int = 3
) -> DataFrame:
    """Return completed rides with a fare more than ``spreads`` IQRs below Q1 or above Q3.

    Quartiles are computed per peer group: vehicle type and distance in whole kilometres.
    """
    peer_keys = ["vehicle_type_id", "whole_km"]
    rides_df = (
        completed_bookings(open_tables(spark, source))
        .filter("vehicle_type_id IS NOT NULL AND ride_distance IS NOT NULL")
        .selectExpr(
            "booking_id",
            "vehicle_type_id",
            "int(floor(ride_distance)) whole_km",
            "booking_value",
        )
    )
    quartiles_df = (
        rank_values(rides_df, peer_keys, F.col("booking_value"))
        .groupBy(*peer_keys)
        .agg(
            F.max("value_count").alias("peer_count"),
            quartile(1).alias("q1"),
            quartile(3).alias("q3"),
        )
        .filter(F.col("peer_count") >= min_peers)
    )
    side_expr = (
        f"CASE WHEN booking_value < q1 - {spreads} * (q3 - q1) THEN 'low'"
        f" WHEN booking_value > q3 + {spreads} * (q3 - q1) THEN 'high' END AS side"
    )
    # Materialize the quartiles so Spark knows their size and can broadcast them to avoid a shuffle.
    return (
        rides_df.join(materialize(quartiles_df, "fare-quartiles"), peer_keys)
        .selectExpr(
            "booking_id",
            *peer_keys,
            "booking_value",
            "peer_count",
            "q1",
            "q3",
            side_expr,
        )
        .filter("side IS NOT NULL")
    )


def _rank_locations_by_revenue(
    core: Tables, sums: DataFrame | None, role: LookupRole, places: int | None = None
) -> DataFrame:
    sort_cols = [F.desc_nulls_first("earned"), role.name_column]
    totals_df = (
        with_lookup_names(
            get_ride_totals_by(core, sums, role.id_column), core, role, how="inner"
        )
        .groupBy(role.name_column)
        .agg(
            F.sum("booking_value").alias("earned"),
            exact_total("rides").alias("ride_count"),
        )
    )
    if places is not None:
        totals_df = totals_df.orderBy(*sort_cols).limit(places)
    return totals_df.select(
        role.name_column,
        F.col("earned").cast("double").alias("revenue"),
        "ride_count",
        F.row_number().over(Window.orderBy(*sort_cols)).alias("sort_order"),
    )
