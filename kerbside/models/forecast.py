"""Forecast daily bookings from trend and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.sources.tables import Tables
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import VEHICLE
from kerbside.warehouse.store import Source, open_tables

# Half-life of the exponential decay applied to observation weights.
_HALF_LIFE_DAYS = 8 * 7
# The fitted slope is shrunk by half when the training dates have this standard deviation.
_TREND_HALF_WEIGHT_DAYS = 3 * 7
# Booking count at which a vehicle type's seasonality has the same weight as the fleet-wide prior.
_FLEET_WEIGHT = 2000


def demand_forecast(
    spark: SparkSession,
    source: Source,
    last_day: date = date(2024, 9, 2),
    days_ahead: int = 28,
) -> DataFrame:
    """Forecast daily bookings per vehicle type, alongside actuals and a seasonal naive baseline.

    The forecast is a linear trend over the full history multiplied by a day-of-week factor; the
    baseline is the last observed value for the same weekday. Recent days have more weight, and
    shorter histories shrink the slope further toward zero. Fitting uses one row per vehicle type
    and day, and no data after ``last_day``.
    """
    type_window = Window.partitionBy("vehicle_type_name")
    type_weekday_window = Window.partitionBy("vehicle_type_name", "weekday")

    def weighted_bookings(window: WindowSpec) -> Column:
        return F.sum(F.col("past") * F.col("weight")).over(window)

    def weighted_avg(expr: str) -> Column:
        return F.sum(F.expr(f"weight * {expr}")).over(type_window) / F.sum(
            "weight"
        ).over(type_window)

    fleet_window = Window.partitionBy()
    fleet_share = (weighted_bookings(Window.partitionBy("weekday")) + 1) / (
        weighted_bookings(fleet_window) + 7
    )
    type_share = (
        weighted_bookings(type_weekday_window) + _FLEET_WEIGHT * F.col("fleet_share")
    ) / (weighted_bookings(type_window) + _FLEET_WEIGHT)
    slope = (
        weighted_avg("day * level") - weighted_avg("day") * weighted_avg("level")
    ) / (
        weighted_avg("day * day")
        - weighted_avg("day") ** 2
        + _TREND_HALF_WEIGHT_DAYS**2
    )
    trend = weighted_avg("level") + slope * (F.col("day") - weighted_avg("day"))
    return (
        _daily_counts(open_tables(spark, source), last_day, days_ahead)
        .selectExpr(
            "*", "pmod(day, 7) AS weekday", "IF(day <= 0, bookings, NULL) AS past"
        )
        # Weight all days in a week equally to avoid bias toward any weekday.
        .selectExpr(
            "*",
            f"IF(day <= 0, pow(2, 7 * ceil(day / 7) / {_HALF_LIFE_DAYS}), NULL) AS weight",
        )
        .withColumn("fleet_share", fleet_share)
        .withColumn("factor", 7 * type_share)
        .withColumn("level", F.col("past") / F.col("factor"))
        .select(
            "vehicle_type_name",
            F.date_add(F.lit(last_day), F.col("day").cast("int")).alias(
                "forecast_date"
            ),
            F.col("bookings").alias("actual_bookings"),
            F.expr("max(IF(day > -7, past, NULL))")
            .over(type_weekday_window)
            .alias("last_week_bookings"),
            F.round(F.greatest(trend * F.col("factor"), F.lit(0.0)), 4).alias(
                "forecast_bookings"
            ),
        )
        .filter(F.col("forecast_date") > last_day)
    )


def _daily_counts(tables: Tables, last_day: date, days_ahead: int) -> DataFrame:
    """Count daily bookings for each vehicle type with history, filling missing days with 0.

    ``day`` is the offset from ``last_day``. It ranges from the start of the type's first week to
    the end of the forecast horizon.
    """
    bookings = tables.read("bookings").filter(
        F.col("booking_date") <= last_day + timedelta(days_ahead)
    )
    # Expand each type's first row into a date spine so days without bookings also get a row.
    date_spine_sql = f"IF(day = first_day, sequence(1 - 7 * ceil((1 - day) / 7), {days_ahead}), array(day))"
    return (
        with_lookup_names(bookings, tables, VEHICLE, how="inner")
        .groupBy(
            "vehicle_type_name",
            F.datediff("booking_date", F.lit(last_day)).alias("day"),
        )
        .agg(F.count("*").alias("bookings"))
        .withColumn(
            "first_day", F.min("day").over(Window.partitionBy("vehicle_type_name"))
        )
        .filter("first_day <= 0")
        .selectExpr("*", f"explode({date_spine_sql}) AS listed_day")
        .groupBy("vehicle_type_name", F.col("listed_day").alias("day"))
        .agg(F.expr("sum(IF(listed_day = day, bookings, 0)) AS bookings"))
    )
