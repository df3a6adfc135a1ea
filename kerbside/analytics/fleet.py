"""Concurrent vehicle usage for fleet sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.moments import is_valid_time, epoch_seconds
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import VEHICLE
from kerbside.warehouse.store import Source, open_tables

# Time is measured in tenths of a second so that seconds and hundredths of a minute are integers.
_SECOND, _MINUTE, _HOUR = 10, 600, 36_000


def peak_vehicles_in_use(spark: SparkSession, source: Source) -> DataFrame:
    """Compute active rides, peak concurrency and busy minutes per vehicle type and hour.

    Each ride is a half-open interval starting at its booking time and lasting its wait plus trip
    time. Intervals are split at hour boundaries, and start and end events are pre-aggregated by
    timestamp before the sweep-line running sum. Each window partition therefore holds at most one
    row per tenth of a second, regardless of ride volume.
    """
    core = open_tables(spark, source)
    bookings = core.read("bookings").filter("booking_date IS NOT NULL AND avg_ctat > 0")
    rides = (
        with_lookup_names(bookings.filter(is_valid_time()), core, VEHICLE, how="inner")
        .withColumn("start", epoch_seconds() * _SECOND)
        .selectExpr(
            "*",
            f"start + bigint((greatest(avg_vtat, 0) + avg_ctat) * {_MINUTE}) AS stop",
        )
    )
    keys = ["vehicle_type_name", "hour"]
    start = f"greatest(start - hour * {_HOUR}, 0)"
    end = f"least(stop - hour * {_HOUR}, {_HOUR})"
    return (
        rides.selectExpr(
            "*",
            f"explode(sequence(floor(start / {_HOUR}), floor((stop - 1) / {_HOUR}))) AS hour",
        )
        .selectExpr(*keys, f"stack(2, {start}, 1, {end}, -1) AS (instant, change)")
        .groupBy(*keys, "instant")
        .agg(
            F.count_if(F.col("change") > 0).alias("starts"),
            F.sum("change").alias("change"),
        )
        .withColumn(
            "in_use", F.sum("change").over(Window.partitionBy(*keys).orderBy("instant"))
        )
        .groupBy(*keys)
        .agg(
            F.sum("starts").alias("active_rides"),
            F.max("in_use").alias("peak_vehicles"),
            F.expr(f"-sum(change * instant) / {_MINUTE} AS busy_minutes"),
        )
        .withColumn(
            "hour", F.expr("TIMESTAMP_NTZ '1970-01-01' + hour * INTERVAL 1 HOUR")
        )
        .withColumnRenamed("hour", "hour_start")
    )
