"""Location reports: route performance, weekly demand, graph analysis and name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.measures import (
    exact_total,
    mean,
    safe_divide,
    share_of_total,
    sum_or_zero,
)
from kerbside.functions.moments import hour_of_day, is_valid_time
from kerbside.operators.graph import connected_components, pagerank
from kerbside.operators.quantiles import median, rank_values
from kerbside.operators.similar_text import fingerprint, link_texts_within_one_edit
from kerbside.operators.skew import salted_join
from kerbside.sources.storage import materialize
from kerbside.sources.tables import Tables, union_by_name
from kerbside.warehouse.events import with_cancelled_by
from kerbside.warehouse.lookups import (
    completed_bookings,
    is_completed,
    with_lookup_names,
)
from kerbside.warehouse.schema import DROP, PICKUP, STATUS
from kerbside.warehouse.store import Source, open_tables

ROUTE = (PICKUP.name_column, DROP.name_column)


def route_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute volume, cancellations, revenue and completed-ride distance and duration per route."""
    core = open_tables(spark, source)
    bookings = with_lookup_names(
        with_cancelled_by(core.read("bookings"), core), core, STATUS
    )
    completed_distance = F.when(is_completed(), F.col("ride_distance"))
    ranked_trip_times = rank_values(
        with_lookup_names(bookings, core, PICKUP, DROP, how="inner"),
        ROUTE,
        F.when(is_completed(), F.col("avg_ctat")),
        bookings=F.count("*"),
        completed=F.count_if(is_completed()),
        cancelled=F.count("cancelled_by"),
        earned=F.sum("booking_value"),
        kilometres=F.sum(completed_distance),
        measured=F.count(completed_distance),
    )
    return ranked_trip_times.groupBy(*ROUTE).agg(
        F.sum("bookings").alias("booking_count"),
        F.sum("completed").alias("completed_count"),
        F.sum("cancelled").alias("cancelled_count"),
        sum_or_zero("earned").alias("revenue"),
        safe_divide(F.sum("kilometres"), F.sum("measured")).alias("avg_distance"),
        median().alias("median_trip_minutes"),
    )


def weekly_demand_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bookings and wait time by pickup location, weekday and hour.

    ``is_peak`` flags each location's busiest hour of the week.
    """
    core = open_tables(spark, source)
    bookings = core.read("bookings").filter(
        F.isnotnull("booking_date") & is_valid_time()
    )
    rank_window = Window.partitionBy("location_name").orderBy(
        F.desc("booking_count"), "weekday_no", "hour_no"
    )
    return (
        with_lookup_names(bookings, core, PICKUP, how="inner")
        .groupBy(
            F.col(PICKUP.name_column).alias("location_name"),
            (F.weekday("booking_date") + 1).alias("weekday_no"),
            hour_of_day().alias("hour_no"),
        )
        .agg(F.count("*").alias("booking_count"), mean("avg_vtat").alias("avg_wait"))
        .select(
            "location_name",
            "weekday_no",
            "hour_no",
            "booking_count",
            share_of_total("booking_count", "location_name").alias("share_percent"),
            "avg_wait",
            (F.row_number().over(rank_window) == 1).alias("is_peak"),
        )
    )


def location_flow_rank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Score locations with PageRank, weighting each route by its completed ride count."""
    core = open_tables(spark, source)
    edges = _count_rides_by_route(core)
    nodes = core.read("locations").withColumnRenamed("location_id", "node")
    dfs = [
        nodes,
        pagerank(nodes.select("node"), edges, damping),
        edges.selectExpr("source AS node", "weight AS rides_out"),
        edges.selectExpr("target AS node", "weight AS rides_in"),
    ]
    return (
        union_by_name(dfs)
        .groupBy(F.col("node").alias("location_id"))
        .agg(
            F.max("location_name").alias("location_name"),
            exact_total("rides_out").alias("rides_out"),
            exact_total("rides_in").alias("rides_in"),
            F.max("score").alias("score"),
        )
    )


def service_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster locations into service areas by linking each to its most frequent destination."""
    core = open_tables(spark, source)
    edges = _count_rides_by_route(core)
    links = edges.groupBy("source").agg(
        F.expr("min_by(target, (-weight, target)) AS target")
    )
    members = (
        core.read("locations")
        .join(
            connected_components(links).toDF("location_id", "component"),
            "location_id",
            "left",
        )
        .selectExpr(
            "location_id", "location_name", "coalesce(component, location_id) AS area"
        )
    )
    internal_edges = edges.join(
        members.selectExpr("location_id AS source", "area"), "source"
    ).join(members.selectExpr("location_id AS target", "area"), ["target", "area"])
    areas = (
        union_by_name([members, internal_edges])
        .groupBy("area")
        .agg(
            F.min("location_id").alias("area_id"),
            F.count("location_id").alias("area_size"),
            exact_total("weight").alias("area_rides"),
        )
    )
    return (
        members.join(
            links.toDF("location_id", "top_destination_id"), "location_id", "left"
        )
        .join(areas, "area")
        .drop("area")
    )


def location_name_variants(
    spark: SparkSession, source: Source, min_length: int = 6
) -> DataFrame:
    """Cluster location names linked by single edits, with the most used spelling as canonical.

    Names shorter than ``min_length`` are excluded because a one-character difference in a short
    name often indicates a different location.
    """
    tables = open_tables(spark, source)
    name_dfs = [
        tables.read("locations").selectExpr("location_name", "true AS in_lookup"),
        tables.read("stg_rides").selectExpr(
            "explode(array(pickup_location, drop_location)) AS location_name",
            "false AS in_lookup",
        ),
    ]
    names = materialize(
        union_by_name(name_dfs)
        .filter(F.length("location_name") >= min_length)
        .groupBy("location_name")
        .agg(
            F.expr("count_if(NOT in_lookup) staged_uses"),
            F.max("in_lookup").alias("in_lookup"),
        )
        .selectExpr("*", "lower(location_name) AS text"),
        "location-names",
    )
    members = (
        names.selectExpr("*", f"{fingerprint('text')} AS node")
        .join(connected_components(link_texts_within_one_edit(names)), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = (
        members.groupBy("component")
        .agg(
            F.expr(
                "min_by(location_name, (-staged_uses, location_name)) AS canonical_name"
            ),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return salted_join(
        members, clusters, ["component"], ["location_name"], how="inner"
    ).select(
        "location_name", "canonical_name", "group_size", "staged_uses", "in_lookup"
    )


def _count_rides_by_route(core: Tables) -> DataFrame:
    """Count completed rides between known locations as directed edges, excluding self-loops."""
    rides = completed_bookings(core).filter("pickup_location_id != drop_location_id")
    edges = (
        with_lookup_names(rides, core, PICKUP, DROP, how="inner")
        .groupBy(
            F.col(PICKUP.id_column).alias("source"),
            F.col(DROP.id_column).alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return materialize(edges, "flows")
