"""Test core table loads and updates: surrogate keys, events, merges, repairs and migrations."""

from __future__ import annotations

import shutil
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from kerbside.operators.validation import RULES, ValidationRule
from kerbside.plans import transfer as transfer_module
from kerbside.plans.incremental import STAGING_BY_DAY, append_once, merge_bookings
from kerbside.plans.ingest import ingest_rides_to_core, stage
from kerbside.plans.migration import (
    VERSION_1,
    VERSION_2,
    migrate,
    read_as,
    warehouse_schema_migration,
)
from kerbside.plans.partial_loads import load_bookings, load_lookups
from kerbside.plans.repair import reject_repair_replay, replay_rejects
from kerbside.plans.transfer import insert_staged, transfer
from kerbside.quality.audits import core_constraint_audit, core_key_audit
from kerbside.sources.tables import INPUT_COLUMNS, Dataset
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import BOOKINGS, CANCELLATION_REASON, VEHICLE
from kerbside.warehouse.setup import import_tables
from kerbside.warehouse.store import Warehouse
from tests.records import landed, staged
from tests.support import files_under, run_sql, collect_sorted, values


def load(warehouse, *rows):
    with warehouse.transaction() as txn:
        txn.append("stg_rides", staged(warehouse.spark, *rows))
    return transfer(warehouse)


def test_loaded_core_passes_key_audits(spark, tmp_path, awkward_folder):
    ingest_rides_to_core(spark, awkward_folder, str(tmp_path))
    assert set(values(core_key_audit(spark, str(tmp_path)), "passed")) == {True}
    audit_df = core_constraint_audit(spark, str(tmp_path))
    assert set(values(audit_df.filter("contains(check_name, '.')"), "passed")) == {True}


def test_key_audit_detects_duplicate_and_null_keys(spark, tables):
    folder = tables(
        bookings=[{"booking_id": key} for key in ("B1", "B1", "B1", None, "B2")]
    )
    failed_df = core_key_audit(spark, folder).filter("NOT passed")
    assert collect_sorted(failed_df) == [("bookings.booking_id", 5, 3, False)]


def test_new_lookup_names_get_unique_ids_above_existing_max(spark, tables):
    folder = tables(
        locations=[{"location_id": 5000, "location_name": "Place 0"}],
        stg_rides=[
            {"drop_location": f"Place {n}", "ingestion_ts": "2024-10-01"}
            for n in range(900)
        ],
    )
    ids = dict(collect_sorted(load_lookups(spark, folder), "name", "lookup_id"))
    assert ids.pop("Place 0") == 5000
    assert len(set(ids.values())) == 899 and min(ids.values()) > 5000


def test_location_has_same_id_for_pickup_and_drop(spark, awkward_folder):
    bookings_df = load_bookings(spark, awkward_folder)
    locations = {
        *collect_sorted(bookings_df, "pickup_name", "pickup_location_id"),
        *collect_sorted(bookings_df, "drop_name", "drop_location_id"),
    }
    assert len(locations) == len(dict(locations)) == len(set(dict(locations).values()))
    assert {("Airfield", 1), (None, None)} <= locations


def test_new_lookup_ids_do_not_collide_with_orphaned_foreign_keys(
    spark, tables, warehouse
):
    orphaned_rows = [
        {"booking_id": f"B{n}", "vehicle_type_id": n} for n in [*range(600), 2**63 - 1]
    ]
    import_tables(
        warehouse,
        Dataset(spark, tables(bookings=orphaned_rows)),
        ["bookings"],
        copy=False,
    )
    load(warehouse, {"booking_id": "NEW", "vehicle_type": "Moto"})
    matched_df = with_lookup_names(
        warehouse.read("bookings"), warehouse, VEHICLE, how="inner"
    )
    assert values(matched_df, "booking_id") == ["NEW"]


def test_incremental_transfers_are_insert_only(spark, warehouse):
    by_driver = {"cancelled_rides_by_driver": 1, "driver_cancellation_reason": "Far"}
    by_customer = {
        "cancelled_rides_by_customer": 1,
        "reason_for_cancelling_by_customer": "Late",
    }
    base_row = {"booking_id": "B1", "vehicle_type": "Moto", "booking_value": 1}
    load(
        warehouse,
        {**base_row, **by_driver},
        {**base_row, **by_customer, "booking_value": 2},
    )
    events_df = with_lookup_names(
        warehouse.read("cancellations"), warehouse, CANCELLATION_REASON
    )
    assert collect_sorted(events_df, "cancelled_by", "reason_description") == [
        ("CUSTOMER", "Late")
    ]
    (moto_id,) = values(warehouse.read("vehicle_types"), "vehicle_type_id")

    load(warehouse, {**base_row, "booking_value": 3}, {**base_row, "booking_id": "B2"})
    bookings = collect_sorted(
        warehouse.read("bookings"), "booking_id", "vehicle_type_id", "booking_value"
    )
    assert bookings == [("B1", moto_id, 1), ("B2", moto_id, 1)]

    files = files_under(warehouse.root)
    version = warehouse.current().version
    transfer(warehouse)
    assert files_under(warehouse.root) == files
    with warehouse.transaction() as txn:
        insert_staged(txn, txn.read("stg_rides"))
    assert warehouse.current().version == version


def test_transfer_loads_pending_rows_after_staging_compaction(spark, warehouse):
    load(warehouse, {"booking_id": "B1"})
    append_once(warehouse, "stg_rides", "later", staged(spark, {"booking_id": "B2"}))
    warehouse.compact("stg_rides")
    assert len(warehouse.current().table("stg_rides").parts) == 1
    assert values(transfer(warehouse).read("bookings"), "booking_id") == ["B1", "B2"]


def test_failed_transfer_rolls_back_and_can_be_retried(warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(transfer_module, "insert_incomplete_rides", lambda *_: 1 / 0)
        load(
            warehouse, {"booking_id": "B1", "vehicle_type": "Moto", "customer_id": "C1"}
        )
    target_tables = ("bookings", "vehicle_types", "customers")
    assert [warehouse.read(name).count() for name in target_tables] == [0, 0, 0]
    transfer(warehouse)
    assert [warehouse.read(name).count() for name in target_tables] == [1, 1, 1]


def test_merge_bookings_is_idempotent(spark, warehouse, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    states = []
    import_tables(warehouse, dataset, copy=False)
    for _ in range(2):
        with warehouse.transaction() as txn:
            merge_bookings(txn, dataset.read("stg_rides"))
        states.append(collect_sorted(warehouse.read("bookings")))
    assert states[0] == states[1]


def test_merge_rewrites_only_affected_month_partitions(spark, warehouse):
    days = ["2024-01-05", "2024-01-06", "2024-02-05", "2024-03-05", None]
    load(
        warehouse,
        *({"booking_id": f"B{n}", "booking_date": day} for n, day in enumerate(days)),
    )
    files_before = set(warehouse.read("bookings").inputFiles())
    with warehouse.transaction() as txn:
        merge_bookings(
            txn, staged(spark, {"booking_id": "B0", "booking_date": "2024-04-01"})
        )
    changed_files = files_before ^ set(warehouse.read("bookings").inputFiles())
    assert {Path(path).parent.name for path in changed_files} == {
        "month=2024-01-01",
        "month=2024-04-01",
    }
    stored_rows = collect_sorted(
        warehouse.read("bookings").selectExpr("booking_id", "string(booking_date)")
    )
    assert [day for _, day in stored_rows] == ["2024-04-01", *days[1:]]


def test_migration_requires_only_affected_tables(spark, tmp_path, awkward_folder):
    for name in ("stg_rides", "bookings", "ride_file_lines"):
        shutil.copy(f"{awkward_folder}/{name}.parquet", tmp_path)
    assert (
        warehouse_schema_migration(spark, str(tmp_path)).filter("row_count > 0").count()
        == 6
    )


def test_incremental_load_writes_only_affected_date_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.transaction() as txn:
        txn.create(STAGING_BY_DAY)
    rows = [{"booking_date": day} for day in ("2024-01-01", "2024-01-02", None)]
    append_once(warehouse, "stg_rides", "first", staged(spark, *rows))
    files_before = files_under(tmp_path / "loads")
    late_df = staged(spark, rows[0])
    assert [append_once(warehouse, "stg_rides", "late", late_df) for _ in range(2)] == [
        True,
        False,
    ]
    changed_files = files_under(tmp_path / "loads") ^ files_before
    assert {p.parent.name for p in changed_files if p.suffix == ".parquet"} == {
        "booking_date=2024-01-01"
    }
    assert warehouse.read("stg_rides").count() == 4


def test_rejects_are_repaired_only_from_existing_data(spark, warehouse):
    driver_cancelled = {
        "booking_status": "driver cancelled",
        "driver_cancellation_reason": "Far",
    }
    raw_df = landed(
        spark,
        {"booking_value": "80"},
        {"booking_value": None, "vehicle_type": None},
        {"booking_value": None, "customer_id": "another ride"},
        {"booking_id": "B2", "driver_ratings": "9", "avg_vtat": "-1"},
        {"booking_id": "B3", **driver_cancelled, "cancelled_rides_by_customer": "1"},
        {"booking_id": None, "driver_ratings": "9"},
    )
    stage(warehouse, raw_df)
    assert collect_sorted(
        replay_rejects(warehouse), "row_id", "repairs", "remaining_reason"
    ) == [
        (2, ["vehicle_type_from_staging", "booking_value_from_staging"], None),
        (3, [], "Booking Value required for completed rides"),
        (4, ["driver_ratings_dropped", "avg_vtat_dropped"], None),
        (5, ["flags_from_status"], None),
        (6, ["driver_ratings_dropped"], "Booking ID is NULL"),
    ]
    columns = (
        "row_id",
        "booking_value",
        "cancelled_rides_by_customer",
        "cancelled_rides_by_driver",
    )
    expected = [(1, 80, 0, 0), (2, 80, 0, 0), (4, 100, 0, 0), (5, 100, 0, 1)]
    assert collect_sorted(warehouse.read("stg_rides"), *columns) == expected

    assert values(replay_rejects(warehouse), "row_id") == [3, 6]
    assert collect_sorted(warehouse.read("stg_rides"), *columns) == expected
    assert warehouse.read("stg_rejects").count() == 5


def test_replay_applies_same_rules_as_initial_load(spark, warehouse):
    rules = (
        *RULES,
        ValidationRule("banned", "Customer is banned", "customer_id = 'X'"),
    )
    invalid_rating = {"driver_ratings": "9"}
    raw_df = landed(spark, invalid_rating, {**invalid_rating, "customer_id": "X"}).drop(
        "ride_distance"
    )
    stage(warehouse, raw_df, rules=rules)
    report = collect_sorted(
        replay_rejects(warehouse, rules=rules), "row_id", "remaining_reason"
    )
    assert report == [(1, None), (2, "Customer is banned")]


def test_replay_report_includes_every_reject(spark, tmp_path, awkward_folder):
    report_df = reject_repair_replay(spark, awkward_folder, str(tmp_path))
    rejects = run_sql(
        awkward_folder, "SELECT row_id, reject_reason FROM (${quarantined_facts})"
    )
    assert collect_sorted(report_df, "row_id", "reject_reason") == sorted(rejects)
    resolved_df = Warehouse(spark, str(tmp_path)).read("resolved_rejects")
    assert (
        0
        < resolved_df.count()
        == report_df.filter("resolved AND size(repairs) > 0").count()
    )


def test_migration_is_compatible_with_old_files_and_readers(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.transaction() as txn:
        txn.create(*VERSION_1)
        txn.append("bookings", spark.sql("SELECT 'OLD' booking_id, 4.2 ride_distance"))
    files = files_under(tmp_path / "loads")
    migrate(warehouse, VERSION_2)
    assert files_under(tmp_path / "loads") == files
    with warehouse.transaction() as txn:
        txn.append(
            "bookings", spark.sql("SELECT 'NEW' booking_id, 123456 ride_distance")
        )
    assert values(warehouse.read("bookings"), "ride_distance") == [
        Decimal("4.2"),
        123456,
    ]
    old_schema_df = read_as(warehouse, "bookings", INPUT_COLUMNS["bookings"])
    assert dict(old_schema_df.dtypes) == INPUT_COLUMNS["bookings"]
    assert values(old_schema_df, "ride_distance") == [None, Decimal("4.2")]


@pytest.mark.parametrize("kind", ["decimal(10,2)", "decimal(12,3)", "string", None])
def test_lossy_migration_is_rejected(warehouse, kind):
    columns = {**BOOKINGS.columns, "booking_value": kind}
    narrowed_table = replace(
        BOOKINGS, columns={name: dtype for name, dtype in columns.items() if dtype}
    )
    with pytest.raises(ValueError, match="bookings.booking_value cannot go from"):
        migrate(warehouse, [narrowed_table])


def test_readers_are_consistent_after_migration_and_load(spark, awkward_folder):
    report_df = warehouse_schema_migration(spark, awkward_folder).filter(
        "table_name = 'stg_rides'"
    )
    [(initial_count,)] = run_sql(awkward_folder, "SELECT count(*) FROM stg_rides")
    [(loaded_count,)] = run_sql(
        awkward_folder, "SELECT sum(loaded_rows) FROM (${file_runs})"
    )
    assert collect_sorted(report_df, "reader", "row_count", "rows_with_origin") == [
        ("new", initial_count + loaded_count, loaded_count),
        ("old", initial_count + loaded_count, 0),
        ("pinned", initial_count, 0),
    ]
