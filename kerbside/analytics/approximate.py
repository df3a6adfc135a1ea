"""Approximate metrics computed from sketches and other bounded-size summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.analytics.locations import ROUTE
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import DROP, PICKUP, VEHICLE
from kerbside.warehouse.store import Source, Warehouse, open_tables

QUANTILE_METRICS = ("booking_value", "ride_distance", "avg_vtat", "avg_ctat")

# 2^14 registers: 16 KB per sketch and a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def customer_sketches(spark: SparkSession, source: Source) -> DataFrame:
    """Build a HyperLogLog sketch of customer ids per vehicle type and month.

    Apply ``estimate_distinct_count`` to any subset of these rows to estimate its distinct
    customers without rescanning the bookings.
    """
    core = open_tables(spark, source)
    bookings = core.read("bookings").filter(
        "booking_date IS NOT NULL AND customer_id IS NOT NULL"
    )
    # Hash the ids first: the sketch ignores empty strings, which are valid ids.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K)
    return (
        with_lookup_names(bookings, core, VEHICLE, how="inner")
        .groupBy(
            "vehicle_type_name", F.trunc("booking_date", "month").alias("month_start")
        )
        .agg(F.count("*").alias("booking_count"), sketch.alias("sketch"))
    )


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Return an aggregate that merges a group's sketches and estimates the distinct count."""
    merged = F.hll_union_agg(sketch)
    # Self-union: the estimate depends on insertion order until merged with a non-empty sketch.
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def approx_distinct_customers(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Save the monthly sketches and estimate monthly and rolling 3-month distinct customers."""
    sketches = Warehouse(spark, root).save(
        "customer_sketches", customer_sketches(spark, source)
    )
    return (
        sketches.selectExpr("*", "explode(array(0, 1, 2)) AS age")
        .groupBy(
            "vehicle_type_name", F.add_months("month_start", "age").alias("month_start")
        )
        .agg(
            F.expr("max(IF(age = 0, booking_count, NULL)) AS booking_count"),
            estimate_distinct_count(F.expr("IF(age = 0, sketch, NULL)")).alias(
                "customers_month"
            ),
            estimate_distinct_count("sketch").alias("customers_3_months"),
        )
        .filter("booking_count IS NOT NULL")
    )


def approx_metric_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of fare, distance, wait time and trip time per vehicle type."""
    core = open_tables(spark, source)
    bookings = with_lookup_names(core.read("bookings"), core, VEHICLE, how="inner")
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    amount_type = dict(bookings.dtypes)["booking_value"]
    summaries_sql = ", ".join(
        f"('{col}' AS metric, count({col}) AS value_count,"
        f" percentile_approx(double({col}), array({quantiles}), {_QUANTILE_ACCURACY}) AS estimates)"
        for col in QUANTILE_METRICS
    )
    return (
        bookings.groupBy("vehicle_type_name")
        .agg(F.expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr("vehicle_type_name", "inline(summaries)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .select(
            "vehicle_type_name",
            "metric",
            F.get(F.lit(list(percentiles)), "place").alias("percentile"),
            "value_count",
            F.col("estimate").cast(amount_type),
        )
    )


def approx_frequent_routes(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in`` of bookings.

    Counts per location pair are aggregated map-side and their state does not grow with the number
    of bookings, so exact counts are as cheap as a sketch.
    """
    core = open_tables(spark, source)
    counts = core.read("bookings").groupBy(PICKUP.id_column, DROP.id_column).count()
    routes = with_lookup_names(counts, core, PICKUP, DROP, how="inner")
    return routes.select(
        *ROUTE,
        F.col("count").alias("estimated_bookings"),
        routes.agg(F.sum("count")).scalar().alias("total_bookings"),
    ).filter(F.col("estimated_bookings") * one_in >= F.col("total_bookings"))
