"""Test reverting loads from the staging and core tables."""

from __future__ import annotations

import pytest

from kerbside.plans import withdrawal
from kerbside.plans.incremental import append_once
from kerbside.plans.transfer import transfer
from kerbside.sources.tables import Dataset
from kerbside.warehouse.setup import import_tables
from tests.records import staged
from tests.support import collect_sorted, values

BAD_LOAD = {"ingestion_ts": "2024-09-01"}
CANCELLED = {"cancelled_rides_by_driver": 1, "driver_cancellation_reason": "Far"}


@pytest.fixture
def loaded(spark, tables, warehouse):
    source_folder = tables(
        bookings=[{"booking_id": "Given", "customer_id": "C0", "booking_value": 1}]
    )
    staged_df = staged(
        spark,
        {
            **BAD_LOAD,
            "booking_id": "Given",
            "customer_id": "C0",
            "booking_value": 2,
            **CANCELLED,
        },
        {**BAD_LOAD, "booking_id": "Alone", "customer_id": "C1", "booking_value": 3},
        {
            **BAD_LOAD,
            "booking_id": "Corrected",
            "customer_id": "C2",
            "booking_value": 4,
        },
        {**BAD_LOAD, "booking_id": "Repeated", "booking_value": 5},
        {"booking_id": "Corrected", "booking_value": 6},
        {"booking_id": "Repeated", "booking_value": 5},
        {"booking_id": None, "customer_id": "C2"},
    )
    append_once(
        import_tables(warehouse, Dataset(spark, source_folder)),
        "stg_rides",
        "all",
        staged_df,
    )
    transfer(warehouse)
    return warehouse


def test_withdraw_reverts_load_atomically_and_idempotently(spark, loaded, monkeypatch):
    snapshot_before = loaded.current()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(withdrawal, "insert_customers", lambda *_: 1 / 0)
        withdrawal.withdraw(loaded, staged(spark, BAD_LOAD))
    assert loaded.current().version == snapshot_before.version

    assert collect_sorted(withdrawal.withdraw(loaded, staged(spark, BAD_LOAD))) == [
        ("bookings", "Alone", "deleted", 3, None),
        ("bookings", "Corrected", "replaced", 4, 6),
        ("cancellations", "Given", "deleted", None, None),
        ("customers", "C1", "deleted", None, None),
    ]
    assert values(loaded.read("bookings"), "booking_value") == [1, 5, 6]
    assert values(loaded.read("customers"), "customer_id") == ["C0", "C2"]
    assert [loaded.read(name).count() for name in ("stg_rides", "withdrawn_rides")] == [
        3,
        4,
    ]

    assert withdrawal.withdraw(loaded, staged(spark, BAD_LOAD)).isEmpty()
    assert loaded.current().version == snapshot_before.version + 1


def test_withdraw_raises_after_imported_rows_are_compacted(spark, loaded):
    loaded.compact("bookings")
    with pytest.raises(ValueError, match="adopted rows of bookings"):
        withdrawal.withdraw(loaded, staged(spark, BAD_LOAD))
