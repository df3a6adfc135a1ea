"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.measures import sum_or_zero
from kerbside.session import cached
from kerbside.sources.storage import materialize
from kerbside.warehouse.store import Source, Warehouse, open_tables

_RFM_FEATURES = ("recency", "frequency", "spend")


def customer_segments(
    spark: SparkSession, source: Source, root: str | None = None, segments: int = 5
) -> DataFrame:
    """Assign each customer a k-means segment based on standardized recency, frequency and spend.

    Segment 0 is the most recently active. Each segment's size and feature means are saved to the
    ``segment_profiles`` table.
    """
    bookings = open_tables(spark, source).read("bookings")
    customers = materialize(
        bookings.dropna(subset=["customer_id", "booking_date"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("booking_count"),
            sum_or_zero("booking_value").alias("total_spend"),
            F.unix_date(F.max("booking_date")).alias("last_day"),
        ),
        "customers",
    ).selectExpr(
        "*",
        "-double(last_day) AS recency",
        "log1p(booking_count) AS frequency",
        "log1p(greatest(total_spend, 0)) AS spend",
    )
    points = _standardize_features(customers)
    distances_sql = ", ".join(
        " + ".join(
            f"pow({feature} - {value}D, 2)"
            for feature, value in zip(_RFM_FEATURES, centroid, strict=True)
        )
        for centroid in _fit_centroids(points, segments)
    )
    assignments = points.selectExpr(
        "*", f"array({distances_sql}) AS distances"
    ).selectExpr(
        "*", "int(array_position(distances, array_min(distances))) - 1 AS segment"
    )
    profiles = assignments.groupBy("segment").agg(
        F.count("*").alias("customers"),
        *(F.avg(feature).alias(feature) for feature in _RFM_FEATURES),
    )
    Warehouse(spark, root).save("segment_profiles", profiles)
    return assignments.select(
        "customer_id", "booking_count", "total_spend", "recency_days", "segment"
    )


def _standardize_features(customers: DataFrame) -> DataFrame:
    """Convert each feature to a z-score, or to 0 if it is constant, and add ``recency_days``."""
    # Round away floating-point noise that depends on task completion order.
    stats_exprs = (
        f"(round(avg({feature}), 9), round(stddev_pop({feature}), 9))"
        for feature in _RFM_FEATURES
    )
    latest_day, *feature_stats = customers.selectExpr(
        "max(last_day)", *stats_exprs
    ).first()
    scaled_features = {
        feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(_RFM_FEATURES, feature_stats, strict=True)
    }
    return customers.withColumns(
        {**scaled_features, "recency_days": F.lit(latest_day) - F.col("last_day")}
    )


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[Sequence[float]]:
    """Fit k-means on deduplicated points weighted by count, and return the sorted centroids.

    Seeded initialization depends on partitioning and row order, so the points are repartitioned
    and sorted by value to make it deterministic.
    """
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted_points = (
        points.groupBy(*_RFM_FEATURES)
        .agg(F.count("*").alias("weight"))
        .repartition(num_partitions, *_RFM_FEATURES)
        .sortWithinPartitions(*_RFM_FEATURES)
        .select(array_to_vector(F.array(*_RFM_FEATURES)).alias("features"), "weight")
    )
    with cached(weighted_points):
        # With fewer than two clusters or distinct points, the only centroid is the mean (zero).
        if (num_clusters := min(num_clusters, weighted_points.count())) < 2:
            return [[0.0] * len(_RFM_FEATURES)]
        model = KMeans(
            k=num_clusters, seed=1, weightCol="weight", maxIter=100, tol=5e-3
        ).fit(weighted_points)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())
