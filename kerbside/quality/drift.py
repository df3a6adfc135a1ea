"""Measure distribution drift between staging and the core for categorical and numeric columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.operators.quantiles import rank_values, value_at_rank
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import (
    BOOKING_NAME_COLUMNS,
    PAYMENT,
    PICKUP,
    STATUS,
    VEHICLE,
)
from kerbside.warehouse.store import Source, open_tables

CATEGORICAL_COLUMNS = (
    "booking_status",
    "vehicle_type",
    "pickup_location",
    "payment_method",
)
NUMERIC_COLUMNS = ("booking_value", "ride_distance", "avg_vtat", "avg_ctat")


def staging_distribution_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report staged rows, rows in buckets unseen in the core, and drift per load date and column.

    Categorical columns are bucketed by value and numeric columns by the core's deciles, with a
    separate bucket for nulls. Drift is the total variation distance from the core distribution:
    0 to 1, or null if the core is empty. It needs only the buckets present on each date, which
    avoids a cross join of dates and buckets.
    """
    tables = open_tables(spark, source)
    bookings_df = with_lookup_names(
        tables.read("bookings"), tables, STATUS, VEHICLE, PICKUP, PAYMENT
    )
    core_df = bookings_df.withColumnsRenamed(
        {BOOKING_NAME_COLUMNS[name]: name for name in CATEGORICAL_COLUMNS}
    )
    buckets = _explode_buckets(tables.read("bookings"))

    def compute_distribution(df: DataFrame, *group_cols: str) -> DataFrame:
        counts_df = (
            df.select(*group_cols, buckets)
            .groupBy(*group_cols, "column_name", "class")
            .count()
        )
        total = F.sum("count").over(Window.partitionBy(*group_cols, "column_name"))
        return counts_df.withColumn("share", F.col("count") / total)

    expected_df = compute_distribution(core_df).selectExpr(
        "column_name", "class", "share AS expected"
    )
    staged_df = tables.read("stg_rides").withColumn(
        "load_date", F.col("ingestion_ts").cast("date")
    )
    total_variation = F.expr(
        "least(sum(greatest(share - coalesce(expected, 0), 0)), 1)"
    )
    return (
        compute_distribution(staged_df, "load_date")
        .join(expected_df, ["column_name", "class"], "left")
        .groupBy("load_date", "column_name")
        .agg(
            F.sum("count").alias("staged_rows"),
            F.expr("sum(IF(expected IS NULL, count, 0)) AS unseen_rows"),
            F.when(F.lit(not tables.read("bookings").isEmpty()), total_variation).alias(
                "drift"
            ),
        )
    )


def _explode_buckets(bookings_df: DataFrame) -> Column:
    """Explode a row into a ``column_name`` and non-null ``class`` (bucket) for each column."""
    stack_args = ", ".join(f"'{name}', {name}" for name in NUMERIC_COLUMNS)
    amounts_df = bookings_df.select(
        *(F.col(name).cast("decimal(12,2)") for name in NUMERIC_COLUMNS)
    )
    amounts_df = amounts_df.selectExpr(
        f"stack({len(NUMERIC_COLUMNS)}, {stack_args}) AS (name, amount)"
    )
    decile_array = F.array(
        *(
            value_at_rank(F.expr(f"({k} * value_count + 9) div 10"))
            for k in range(1, 10)
        )
    )
    deciles_df = (
        rank_values(amounts_df, ["name"], F.col("amount"))
        .groupBy("name")
        .agg(decile_array)
    )
    edges = {
        name: [edge for edge in deciles if edge is not None]
        for name, deciles in deciles_df.collect()
    }

    buckets = {name: F.col(name) for name in CATEGORICAL_COLUMNS}
    for name in NUMERIC_COLUMNS:
        edges_exceeded = (
            (F.col(name) > edge).cast("int") for edge in edges.get(name, ())
        )
        buckets[name] = F.when(
            F.isnotnull(name), sum(edges_exceeded, F.lit(0)).cast("string")
        )
    structs = (
        F.struct(F.lit(name), F.array(bucket)) for name, bucket in buckets.items()
    )
    return F.inline(F.array(*structs)).alias("column_name", "class")
