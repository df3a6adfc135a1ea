"""Test the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest

from kerbside.analytics import (
    approximate,
    bookings,
    cancellations,
    customers,
    dashboard,
    fleet,
    incomplete,
    locations,
    metrics,
    revenue,
)
from kerbside.logs import reports
from kerbside.models import forecast
from kerbside.operators.sifting import validate_and_deduplicate
from kerbside.plans import deliveries, incremental, steps
from kerbside.quality import audits, drift, profiles, rates
from kerbside.session import default_settings
from kerbside.sources.files import find_deliveries
from kerbside.sources.reading import read_deliveries, reading_space
from kerbside.sources.storage import Scratch
from kerbside.sources.tables import Dataset
from kerbside.warehouse.setup import import_tables
from kerbside.warehouse.store import Warehouse

QUERIES = (
    approximate.approx_frequent_routes,
    audits.stage_core_reconciliation,
    bookings.booking_status_distribution,
    bookings.distance_buckets_by_vehicle,
    cancellations.cancellation_totals,
    cancellations.lost_revenue_by_segment,
    cancellations.rebooking_after_cancellation,
    customers.customer_summary,
    dashboard.dashboard_filter_options,
    dashboard.dashboard_monthly_revenue,
    deliveries.file_schema_drift,
    drift.staging_distribution_drift,
    fleet.peak_vehicles_in_use,
    forecast.demand_forecast,
    incomplete.incomplete_cost_by_reason,
    incremental.booking_change_feed,
    incremental.skip_already_staged,
    locations.route_performance,
    metrics.metric_correlations_by_vehicle,
    profiles.raw_column_profile,
    rates.daily_quality_rates,
    reports.log_error_bursts,
    revenue.daily_revenue_trend,
    revenue.fare_outliers,
    steps.clean_rides,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_broadcast_cartesian_product_or_python_udf(
    spark, awkward_folder, plan_of, query
):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(query(spark, awkward_folder))
    assert not re.search("Broadcast|Cartesian|EvalPython|InPandas|RoundRobin", plan)


def test_validate_and_deduplicate_scans_and_shuffles_once_with_partial_agg(
    spark, awkward_folder, plan_of
):
    plan = plan_of(
        validate_and_deduplicate(Dataset(spark, awkward_folder).read("raw_rides"))
    )
    assert re.findall(r"^\(\d+\) (Scan|Exchange)", plan, re.M) == ["Scan", "Exchange"]
    assert "partial_min_by" in plan


def test_correlations_use_single_scan(spark, awkward_folder, plan_of):
    assert (
        plan_of(metrics.metric_correlations(spark, awkward_folder)).count(
            ") Scan parquet"
        )
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, awkward_folder, plan_of
):
    extract_plan = plan_of(dashboard.dashboard_extract(spark, awkward_folder))
    assert "GreaterThanOrEqual(booking_date,2024-03-01)" in extract_plan
    assert "LessThan(asctime,2024-11-18" in plan_of(
        reports.log_lookup(spark, awkward_folder)
    )
    top_pickups_plan = plan_of(revenue.top_pickup_locations(spark, awkward_folder))
    assert (
        "ReadSchema: struct<pickup_location_id:bigint,booking_value:decimal(10,2)>"
        in top_pickups_plan
    )
    assert "TakeOrderedAndProject" in top_pickups_plan


@pytest.mark.parametrize(
    ("name", "parser", "scans"),
    [("a.csv", "regexp_extract_all", 2), ("a.json", "from_json", 1)],
)
def test_files_are_parsed_in_one_scan(
    spark, tmp_path, plan_of, monkeypatch, name, parser, scans
):
    plans = []
    original_materialize = Scratch.materialize

    def materialize_spy(scratch, df):
        plans.append(plan_of(df))
        return original_materialize(scratch, df)

    monkeypatch.setattr(Scratch, "materialize", materialize_spy)
    (tmp_path / name).write_text("any line")
    with reading_space(spark) as scratch:
        records_df, _ = read_deliveries(
            spark, find_deliveries(spark, [tmp_path]), scratch
        )
        plans.append(plan_of(records_df))
    assert sum(plan.count(") Scan text") for plan in plans) == scans
    assert sum("Scan text" in plan and parser in plan for plan in plans) == 1
    assert "SortAggregate" not in plans[0]


def test_dashboard_date_filter_prunes_month_partitions(
    spark, warehouse, awkward_folder, plan_of
):
    import_tables(warehouse, Dataset(spark, awkward_folder))
    extract_df = dashboard.dashboard_extract(spark, warehouse)
    assert re.search(
        r"PartitionFilters: \[.*\(month#\d+ >= 2024-03-01\)", plan_of(extract_df)
    )
    assert (
        extract_df.count()
        == dashboard.dashboard_extract(spark, awkward_folder).count()
        > 0
    )


def test_rollup_explodes_after_shuffle_by_customer(
    spark, awkward_folder, plan_of, monkeypatch
):
    monkeypatch.setattr(Warehouse, "save", lambda _, name, df: df)
    plan = plan_of(dashboard.dashboard_rollup(spark, awkward_folder))
    before, after = plan.split(") Generate")
    assert "hashpartitioning(customer_id" in before
    assert not re.search("hashpartitioning.*customer_id", after)
