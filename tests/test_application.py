"""Test the CLI, log persistence, analyses and dashboard against a real warehouse."""

from __future__ import annotations

import logging
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from kerbside.__main__ import main
from kerbside.analytics.dashboard import (
    TILES,
    Filters,
    dashboard_extract,
    dashboard_refresh,
)
from kerbside.analytics.suite import ANALYSES, Analysis, analytics_suite, run_analyses
from kerbside.functions.moments import utc_now
from kerbside.logs import handler
from kerbside.logs.reports import log_lookup, log_run_history
from kerbside.plans.application import run
from kerbside.sources.tables import Dataset
from kerbside.warehouse.store import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.records import CSV_HEADER, csv_line
from tests.support import assert_same_rows, collect_sorted, values


def test_cli_ingests_analyses_and_logs(spark, tmp_path, capsys):
    csv_path = tmp_path / "rides.csv"
    root = str(tmp_path / "warehouse")
    csv_path.write_text(
        "\n".join([CSV_HEADER, csv_line("B1"), csv_line("B1"), csv_line("B2", 50)])
    )

    assert main(["--warehouse", root, "--file", str(csv_path), "--analyze"]) == 0

    assert "revenue_by_vehicle_type" in capsys.readouterr().out
    revenue_df = Warehouse(spark, root).read("revenue_by_vehicle_type")
    assert collect_sorted(revenue_df) == [("Trike", 150.0, 2, 1)]
    history_df = log_run_history(spark, root)
    assert collect_sorted(
        history_df, "completed_runs", "total_rows", "duplicate_rows"
    ) == [(1, 3, 1)]


def test_failure_returns_exit_code_1_and_queues_alert(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    start = utc_now()
    assert (
        main(["--warehouse", root, "--file", str(tmp_path / "absent.csv"), "--analyze"])
        == 1
    )
    assert values(Warehouse(spark, root).read("alert_outbox"), "message") == [
        "Run aborted"
    ]
    logs_df = log_lookup(
        spark, root, start, start + timedelta(hours=1), ["INFO", "ERROR"]
    )
    assert values(logs_df, "headline") == [
        "Job accepted",
        "Job closed",
        "The job failed",
    ]


def test_log_write_failure_does_not_fail_job(warehouse, monkeypatch):
    monkeypatch.setattr(handler, "store_log_records", lambda *_: 1 / 0)
    monkeypatch.setattr(logging, "raiseExceptions", False)
    assert run(warehouse).succeeded


def test_one_failing_analysis_does_not_stop_the_others(spark, tmp_path, awkward_folder):
    def broken_report(spark, _):
        return spark.range(1).selectExpr(
            "string(raise_error('made-up failure')) AS result"
        )

    bookings_analysis, revenue_analysis = ANALYSES[:2]
    failing_analysis = Analysis.of(
        "revenue", revenue_analysis.reports["revenue_totals"], broken_report
    )
    summary = analytics_suite(
        spark, awkward_folder, str(tmp_path), [failing_analysis, bookings_analysis]
    ).first()
    assert (summary.total_bookings, summary.total_revenue) == (401, None)
    assert summary.failed_analyses == 1
    snapshot = Warehouse(spark, str(tmp_path)).current()
    assert "revenue_totals" not in snapshot.tables
    outcomes = collect_sorted(snapshot.read("analysis_runs"), "analysis", "succeeded")
    assert outcomes == [("bookings", True), ("revenue", False)]


def test_booking_and_revenue_analyses_share_one_scan(
    spark, warehouse, awkward_folder, monkeypatch
):
    scanned_files = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        scanned_files.extend(writer._df.inputFiles())
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    assert run_analyses(Dataset(spark, awkward_folder), warehouse, ANALYSES[:2]) == []
    assert sum(name.endswith("/bookings.parquet") for name in scanned_files) == 1


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_suite_results_match_standalone_reports(spark, warehouse, tables, copies):
    input_tables = generate_edge_case_tables(seed=1)
    input_tables["bookings"] = [
        *input_tables["bookings"],
        {"booking_id": "all else null"},
        {},
    ]
    folder = tables(
        **{name: list(rows) * copies for name, rows in input_tables.items()}
    )
    assert run_analyses(Dataset(spark, folder), warehouse) == []
    for analysis in ANALYSES:
        for table, report in analysis.reports.items():
            assert_same_rows(
                warehouse.read(table).toArrow(), report(spark, folder).toArrow()
            )


def test_unreadable_column_fails_only_dependent_analyses(spark, warehouse, tables):
    dataset = Dataset(spark, tables())
    # Simulate a schema mismatch by writing booking_value as a boolean.
    invalid_df = spark.sql("SELECT 'B1' AS booking_id, true AS booking_value")
    invalid_df.write.parquet(dataset.path("bookings"), "overwrite")
    assert run_analyses(dataset, warehouse, ANALYSES[:2]) == ["revenue"]
    assert collect_sorted(warehouse.read("booking_totals")) == [(1,)]


def test_dashboard_filters_are_optional(spark, awkward_folder):
    assert dashboard_extract(spark, awkward_folder, Filters()).count() == 401
    day = date(2024, 3, 10)
    filtered_df = dashboard_extract(
        spark, awkward_folder, Filters(day, day, ["Trike"], ["Completed"])
    )
    actual = collect_sorted(
        filtered_df, "booking_date", "vehicle_type", "booking_status"
    )
    assert set(actual) == {(day, "Trike", "Completed")}


def test_dashboard_refresh_overwrites_all_tiles(spark, tmp_path, awkward_folder):
    def refresh(vehicle_type: str) -> dict:
        filters = Filters(vehicle_types=[vehicle_type])
        metrics_df = dashboard_refresh(spark, awkward_folder, str(tmp_path), filters)
        return dict(collect_sorted(metrics_df, "tile", "value"))

    unpaid_metrics = refresh("Free")
    assert (unpaid_metrics["vehicle_revenue"], unpaid_metrics["avg_booking_value"]) == (
        0,
        None,
    )
    assert refresh("Unused") == {
        "total_bookings": 0,
        "total_revenue": 0,
        "avg_booking_value": 0,
    }
    tile_warehouse = Warehouse(spark, str(tmp_path))
    assert [tile_warehouse.read(name).count() for name in TILES] == [3, 0, 0, 0]
