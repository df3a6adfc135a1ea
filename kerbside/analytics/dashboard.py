"""Dashboard datasets: a filtered extract, the tiles built from it, and a precomputed rollup."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.analytics.metrics import METRICS
from kerbside.functions.measures import mean, safe_divide, sum_or_zero
from kerbside.functions.moments import utc_now
from kerbside.operators.correlation import compute_correlations
from kerbside.session import run_concurrently
from kerbside.sources.tables import Tables, literal_df, union_by_name
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import STATUS, VEHICLE
from kerbside.warehouse.store import Source, Transaction, Warehouse, open_tables

PREVIEW_ROWS = 500
EXTRACT_TTL = timedelta(minutes=5)

# A rollup task holds up to eight entries per booking while counting distinct customers.
_BOOKINGS_PER_TASK = 50_000


@dataclass(frozen=True)
class Filters:
    """Dashboard filters. Both dates are inclusive; ``None`` or an empty list disables a filter."""

    start_date: date | None = None
    end_date: date | None = None
    vehicle_types: Sequence[str] = ()
    statuses: Sequence[str] = ()

    def as_text(self) -> str:
        """Serialize the filters to canonical JSON, independent of list order."""
        sorted_lists = (
            sorted(set(names)) for names in (self.vehicle_types, self.statuses)
        )
        return json.dumps([self.start_date, self.end_date, *sorted_lists], default=str)


# Default filters for the dashboard pages.
HALF_YEAR = Filters(date(2024, 1, 1), date(2024, 6, 30))
CITY_FLEET_HALF_YEAR = Filters(
    HALF_YEAR.start_date,
    HALF_YEAR.end_date,
    ("City Hatch", "Trike", "Family Van", "Pilot Pod"),
)
SMALL_VEHICLES = Filters(vehicle_types=("City Hatch", "Trike"))
STARTED_RIDES = Filters(date(2024, 3, 1), statuses=("Completed", "Incomplete"))


def filter_bookings(core: Tables, filters: Filters) -> DataFrame:
    """Return bookings matching ``filters``, with exact amounts, vehicle type and status."""
    bookings = core.read_months("bookings", filters.start_date, filters.end_date)
    df = with_lookup_names(bookings, core, VEHICLE, STATUS).selectExpr(
        "booking_id",
        "booking_date",
        *METRICS,
        "vehicle_type_name AS vehicle_type",
        "status_name AS booking_status",
    )
    if filters.start_date:
        df = df.filter(F.col("booking_date") >= filters.start_date)
    if filters.end_date:
        df = df.filter(F.col("booking_date") <= filters.end_date)
    if filters.vehicle_types:
        df = df.filter(F.col("vehicle_type").isin(*filters.vehicle_types))
    if filters.statuses:
        df = df.filter(F.col("booking_status").isin(*filters.statuses))
    return df


def get_or_create_extract(
    txn: Transaction,
    core: Tables,
    filters: Filters,
    now: datetime,
    ttl: timedelta = EXTRACT_TTL,
) -> tuple[DataFrame, bool]:
    """Return the ``filter_bookings`` result from its cache table, and whether it was a cache hit.

    Extracts are keyed by the core's root path and the filters. An extract is reused, even if
    stale, until ``ttl`` has elapsed since it was built, after which it is rebuilt.
    """
    digest = hashlib.sha256(f"{filters.as_text()}{core.root}".encode()).hexdigest()
    table_name = f"dashboard_extract_{digest[:24]}"
    built_at = (
        txn.table(table_name).marks["built_at"] if table_name in txn.tables else None
    )
    cache_hit = (
        bool(built_at) and timedelta() <= now - datetime.fromisoformat(built_at) < ttl
    )
    if not cache_hit:
        txn.save(table_name, filter_bookings(core, filters))
        txn.mark(table_name, "filters", filters.as_text())
        txn.mark(table_name, "built_at", now.isoformat())
    return txn.read(table_name), cache_hit


def figures_tile(chosen: DataFrame) -> DataFrame:
    """Compute headline KPIs, status counts and revenue per vehicle type in one aggregation.

    ``sort_order`` ranks the rows of each tile by descending value, breaking ties by label.
    """
    # The placeholder row affects no aggregate but ensures totals are emitted for empty input.
    placeholder_df = literal_df(chosen.sparkSession, {"counts": "boolean"}, [[None]])
    aggregates = (
        union_by_name([chosen.withColumn("counts", F.lit(True)), placeholder_df])
        .groupingSets(
            [[], ["booking_status"], ["vehicle_type"]], "booking_status", "vehicle_type"
        )
        .agg(
            (F.grouping_id() == 0b11).alias("is_total"),
            F.count("counts").cast("double").alias("bookings"),
            sum_or_zero("booking_value").alias("revenue"),
            mean("booking_value").alias("average"),
        )
    )
    kpis = aggregates.selectExpr("""inline(CASE
            WHEN is_total THEN array(
                ('total_bookings' tile, 'all' label, bookings value),
                ('total_revenue' tile, 'all' label, revenue value),
                ('avg_booking_value' tile, 'all' label, IF(bookings = 0, 0D, average) value))
            WHEN booking_status IS NOT NULL
                THEN array(('status_count' tile, booking_status label, bookings value))
            WHEN vehicle_type IS NOT NULL
                THEN array(('vehicle_revenue' tile, vehicle_type label, revenue value))
        END)""")
    rank_window = Window.partitionBy("tile").orderBy(F.desc("value"), "label")
    return kpis.withColumn("sort_order", F.row_number().over(rank_window))


def monthly_revenue_tile(chosen: DataFrame) -> DataFrame:
    """Aggregate bookings and revenue by calendar month, filling gaps between months with 0."""
    next_month = F.lead("month").over(Window.orderBy("month"))
    return (
        chosen.filter("booking_date IS NOT NULL")
        .groupBy(F.trunc("booking_date", "month").alias("month"))
        .agg(
            F.count("*").alias("bookings"),
            sum_or_zero("booking_value").alias("revenue"),
        )
        .withColumn(
            "span",
            F.coalesce(F.months_between(next_month, "month").cast("int"), F.lit(1)),
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS ahead")
        .selectExpr(
            "last_day(add_months(month, ahead)) AS month_end",
            "IF(ahead = 0, bookings, 0) AS booking_count",
            "IF(ahead = 0, revenue, 0) AS revenue",
        )
    )


def correlation_tile(chosen: DataFrame) -> DataFrame:
    """Compute the correlation matrix over bookings with all five metrics; empty if none qualify."""
    matrix = compute_correlations(chosen.dropna(subset=METRICS), METRICS)
    return matrix.filter("pair_count > 0").withColumnRenamed("pair_count", "row_count")


def preview_tile(chosen: DataFrame) -> DataFrame:
    """Return the bookings with the lowest ids, so the preview is stable across refreshes."""
    return _cast_metrics_to_double(chosen.orderBy("booking_id").limit(PREVIEW_ROWS))


TILES = {
    "dashboard_figures": figures_tile,
    "dashboard_monthly_revenue": monthly_revenue_tile,
    "dashboard_correlations": correlation_tile,
    "dashboard_preview": preview_tile,
}


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    filters: Filters = CITY_FLEET_HALF_YEAR,
    extract_ttl: timedelta = EXTRACT_TTL,
) -> DataFrame:
    """Overwrite all tile tables for ``filters`` in a single commit and return the KPIs.

    All tiles share one extract from ``get_or_create_extract``, so the core tables are scanned at
    most once.
    """
    with Warehouse(spark, root).transaction() as txn:
        core = open_tables(spark, source)
        extract, _ = get_or_create_extract(txn, core, filters, utc_now(), extract_ttl)

        def refresh_tile(table: str) -> None:
            txn.save(table, TILES[table](extract))

        run_concurrently(spark, [partial(refresh_tile, table) for table in TILES])
    return (
        txn.read("dashboard_figures").orderBy("tile", "sort_order").drop("sort_order")
    )


def dashboard_extract(
    spark: SparkSession, source: Source, filters: Filters = STARTED_RIDES
) -> DataFrame:
    """Return the filtered bookings with lookup names added and metrics cast to double."""
    return _cast_metrics_to_double(filter_bookings(open_tables(spark, source), filters))


def dashboard_monthly_revenue(
    spark: SparkSession, source: Source, filters: Filters = SMALL_VEHICLES
) -> DataFrame:
    """Compute only the monthly revenue tile."""
    return monthly_revenue_tile(filter_bookings(open_tables(spark, source), filters))


def dashboard_correlations(
    spark: SparkSession, source: Source, filters: Filters = HALF_YEAR
) -> DataFrame:
    """Compute only the correlation tile."""
    return correlation_tile(filter_bookings(open_tables(spark, source), filters))


def dashboard_sample_rows(
    spark: SparkSession, source: Source, filters: Filters = HALF_YEAR
) -> DataFrame:
    """Compute only the preview tile."""
    return preview_tile(filter_bookings(open_tables(spark, source), filters))


def dashboard_filter_options(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the booking date range and the sorted vehicle types and statuses."""
    core = open_tables(spark, source)
    dfs = [
        core.read("bookings").selectExpr(
            "min(booking_date) first", "max(booking_date) last"
        ),
        core.read("vehicle_types").select("vehicle_type_name"),
        core.read("booking_statuses").select("status_name"),
    ]
    return union_by_name(dfs).agg(
        F.min("first").alias("min_date"),
        F.max("last").alias("max_date"),
        F.sort_array(F.collect_set("vehicle_type_name")).alias("vehicle_types"),
        F.sort_array(F.collect_set("status_name")).alias("statuses"),
    )


def dashboard_rollup(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Overwrite the rollup table with a full cube of metrics by month, vehicle type and status.

    Bookings are pre-aggregated by customer and dimensions, then repartitioned by customer. Grouping
    sets are expanded and distinct customers counted within each partition, so only partial
    aggregates are shuffled afterwards. The partition count is derived from the booking count
    because Spark would otherwise size partitions by their compressed bytes before the expansion.
    """
    core = open_tables(spark, source)
    bookings = core.read("bookings")
    n_tasks = max(
        bookings.count() // _BOOKINGS_PER_TASK + 1,
        spark.sparkContext.defaultParallelism,
    )
    dimension_flags = {
        "month_start": "all_months",
        "vehicle_type": "all_vehicles",
        "booking_status": "all_statuses",
    }
    group_cols = [*dimension_flags.values(), *dimension_flags]
    grouping_sets = []
    for rollup_mask in product((False, True), repeat=len(dimension_flags)):
        dimensions = zip(dimension_flags, rollup_mask, strict=True)
        masked_cols = (
            F.when(F.lit(not rolled_up), F.col(name)) for name, rolled_up in dimensions
        )
        grouping_sets.append(F.struct(*map(F.lit, rollup_mask), *masked_cols))
    measure_cols = ("bookings", "priced", "revenue")
    cube = (
        with_lookup_names(bookings, core, VEHICLE, STATUS)
        .groupBy(
            F.trunc("booking_date", "month").alias("month_start"),
            F.col("vehicle_type_name").alias("vehicle_type"),
            F.col("status_name").alias("booking_status"),
            "customer_id",
        )
        .agg(
            F.count("*").alias("bookings"),
            F.count("booking_value").alias("priced"),
            F.sum("booking_value").alias("revenue"),
        )
        .repartition(n_tasks, "customer_id")
        .select(
            "customer_id",
            *measure_cols,
            F.inline(F.array(grouping_sets)).alias(*group_cols),
        )
        .groupBy("customer_id", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
        .groupBy(*group_cols)
        .agg(
            F.sum("bookings").alias("booking_count"),
            F.count("customer_id").alias("customer_count"),
            sum_or_zero("revenue").alias("revenue"),
            safe_divide(F.sum("revenue"), F.sum("priced")).alias("avg_value"),
        )
    )
    return Warehouse(spark, root).save("dashboard_rollup", cube)


def _cast_metrics_to_double(bookings: DataFrame) -> DataFrame:
    return bookings.withColumns({name: F.col(name).cast("double") for name in METRICS})
