"""Tests for dashboard tile ordering, extract caching and rollup partitioning."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from kerbside.analytics.dashboard import (
    Filters,
    dashboard_refresh,
    dashboard_rollup,
    get_or_create_extract,
)
from kerbside.sources.tables import Dataset
from kerbside.warehouse.store import Warehouse
from tests.support import collect_sorted


def test_tiles_are_ranked(spark, warehouse, awkward_folder):
    metrics = dashboard_refresh(
        spark, awkward_folder, warehouse.root, Filters()
    ).collect()
    assert metrics == sorted(metrics, key=lambda row: (row.tile, -row.value, row.label))
    ranked = collect_sorted(
        warehouse.read("dashboard_figures"), "tile", "sort_order", "label"
    )
    assert [label for _, _, label in ranked] == [row.label for row in metrics]


def test_extracts_are_cached_per_dataset(
    spark, warehouse, awkward_folder, tables, monkeypatch
):
    metrics = collect_sorted(dashboard_refresh(spark, awkward_folder, warehouse.root))
    assert collect_sorted(dashboard_refresh(spark, tables(), warehouse.root)) != metrics
    monkeypatch.setattr(Dataset, "read", None)
    assert (
        collect_sorted(dashboard_refresh(spark, awkward_folder, warehouse.root))
        == metrics
    )


def test_cache_hit_does_not_extend_extract_ttl(spark, warehouse, empty_folder):
    def is_cache_hit(seconds: int, *statuses: str) -> bool:
        now = datetime(2025, 1, 1) + timedelta(seconds=seconds)
        filters = Filters(statuses=statuses)
        with warehouse.transaction() as txn:
            return get_or_create_extract(
                txn, Dataset(spark, empty_folder), filters, now
            )[1]

    requests = [
        (0, "A", "B"),
        (1, "A"),
        (299, "B", "A"),
        (300, "A", "B"),
        (301, "A", "B"),
    ]
    assert [is_cache_hit(*request) for request in requests] == [
        False,
        False,
        True,
        False,
        True,
    ]


def test_rollup_partitions_scale_with_booking_count(
    spark, empty_folder, monkeypatch, capsys
):
    monkeypatch.setattr(Warehouse, "save", lambda _, name, rows: rows)

    def get_partition_count(row_count: int) -> int:
        bookings_df = spark.range(row_count).selectExpr(
            "string(id) AS customer_id",
            "DATE '2025-01-01' AS booking_date",
            "id % 3 AS vehicle_type_id",
            "id % 5 AS status_id",
            "1.5 AS booking_value",
        )
        dataset = Dataset(spark, empty_folder)
        original_read = dataset.read
        dataset.read = lambda name: (
            bookings_df if name == "bookings" else original_read(name)
        )
        dashboard_rollup(spark, dataset).explain()
        plan = capsys.readouterr().out
        return int(re.search(r"hashpartitioning\(customer_id#\d+, (\d+)", plan)[1])

    assert get_partition_count(60_000_000) > 5 * get_partition_count(10_000_000)
