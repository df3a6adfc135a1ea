"""Tests for staging raw records: rejects, deduplication, the run log and restarts."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark import TaskContext

from kerbside.fields import FIELDS
from kerbside.plans import backlog
from kerbside.plans.backlog import Stopped, ingest_backlog
from kerbside.plans.declared import SourceRules, load_source
from kerbside.plans.ingest import Summary, ingest_records, quarantine_rejects, stage
from kerbside.session import default_settings
from kerbside.sources.tables import literal_df
from kerbside.warehouse.schema import CORE_TABLE_NAMES
from kerbside.warehouse.store import Warehouse
from tests.records import VALID_RECORD, landed
from tests.support import files_under, collect_sorted, values


def test_deduplication_ignores_rejected_records(spark, warehouse):
    invalid = {"booking_value": "-1"}
    raw_df = landed(
        spark, invalid, invalid, {"booking_id": '"B1"'}, {}, {"file_name": "b.csv"}
    )
    runs_df = stage(warehouse, raw_df)
    staged = collect_sorted(
        warehouse.read("stg_rides"), "row_id", "booking_id", "copies"
    )
    assert staged == [(3, "B1", 2), (5, "B1", 1)]
    assert len(set(values(warehouse.read("stg_rejects"), "reject_id"))) == 2
    assert Summary.of(runs_df) == Summary(5, 0, 2, 1, 2)
    assert collect_sorted(runs_df, "file_name", "outcome", "loaded_value") == [
        ("a.csv", "staged", Decimal(100)),
        ("b.csv", "staged", Decimal(100)),
    ]


def test_stores_full_rejected_record_as_json(spark, warehouse):
    # Synthetic text that needs escaping.
    overrides = {
        "pickup_location": ' the "Mill"\\\né ',
        "customer_id": "NaN",
        "driver_ratings": "50",
    }
    stage(warehouse, landed(spark, overrides))
    (reject,) = warehouse.read("stg_rejects").collect()
    expected = {**VALID_RECORD, **overrides, "customer_id": None}
    assert json.loads(reject.raw_record) == {
        **{field.header: expected.get(field.name) for field in FIELDS},
        "reject_reason": reject.reject_reason,
    }
    assert reject.source_name == "ride_bookings" and reject.ingestion_ts is not None


def test_valid_records_are_not_quarantined(spark, tables, tmp_path):
    folder = tables(raw_rides=[{**VALID_RECORD, "row_id": 1}])
    root = str(tmp_path / "warehouse")
    assert quarantine_rejects(spark, folder, root).isEmpty()
    assert not Warehouse(spark, root).current().table("stg_rejects").parts


def test_aborted_load_rolls_back_and_logs_failed_run(spark, warehouse):
    def abort_commit(txn):
        assert txn.added("stg_rides").count() == txn.added("stg_rejects").count() == 1
        raise RuntimeError("too many rejects")

    with pytest.raises(RuntimeError):
        stage(
            warehouse,
            landed(spark, {}, {"booking_id": None}),
            before_commit=abort_commit,
        )
    assert (
        warehouse.read("stg_rides").isEmpty()
        and warehouse.read("stg_rejects").isEmpty()
    )
    run_log = collect_sorted(
        warehouse.read("ingest_runs"), "file_name", "outcome", "error"
    )
    assert run_log == [("a.csv", "failed", "RuntimeError: too many rejects")]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    raw_df = landed(
        spark, *({"booking_id": f"B{n // 2}"} for n in range(20)), {"booking_id": ""}
    )
    flaky_df = raw_df.repartition(3, "row_id").mapInArrow(
        fail_first_attempt, raw_df.schema
    )
    assert Summary.of(stage(warehouse, flaky_df)) == Summary(21, 0, 1, 10, 10)
    assert values(warehouse.read("stg_rides"), "row_id") == list(range(1, 20, 2))


def test_ingest_records_is_idempotent(spark, warehouse):
    raw_df = landed(spark, {}, {"booking_id": None})
    ingest_records(warehouse, raw_df)
    snapshot_before = warehouse.current()
    assert ingest_records(warehouse, raw_df).isEmpty()
    assert warehouse.current().tables == snapshot_before.tables


def test_empty_input_still_transfers_pending_staged_rows(spark, warehouse):
    stage(warehouse, landed(spark, {}))
    assert not any(warehouse.current().table(name).parts for name in CORE_TABLE_NAMES)
    assert Summary.of(ingest_records(warehouse, landed(spark))) == Summary(
        0, 0, 0, 0, 0
    )
    assert values(warehouse.read("bookings"), "booking_id") == ["B1"]


@pytest.mark.parametrize("waves_left", [2, 1])
def test_interrupted_backlog_loads_exactly_once_after_restart(
    spark, warehouse, waves_left
):
    daily_rows = [
        {"file_name": f"{day}.csv", "booking_id": f"B{day}"} for day in range(3)
    ]
    raw_df = landed(
        spark, *daily_rows, *({**row, "customer_id": None} for row in daily_rows)
    )
    with pytest.raises(Stopped):
        ingest_backlog(warehouse, raw_df, 3, lambda remaining: remaining == waves_left)
    assert warehouse.read("stg_rides").count() == 2 - waves_left

    restarted = Warehouse(spark, warehouse.root)
    ingest_backlog(restarted, raw_df)
    assert values(restarted.read("stg_rides"), "row_id") == [1, 2, 3]
    assert values(restarted.read("stg_rejects"), "row_id") == [4, 5, 6]
    assert values(restarted.read("ingest_runs"), "outcome") == [
        "failed",
        *["finished"] * 3,
    ]
    assert restarted.read("bookings").count() == 3

    files_before = files_under(warehouse.root)
    ingest_backlog(restarted, raw_df)
    assert files_under(warehouse.root) == files_before


def test_every_backlog_batch_uses_all_cores(spark, warehouse, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "landed")
    task_counts = []
    # Use long synthetic IDs so that row data, not the Parquet footer, fills most input splits.
    keys_df = spark.range(0, 1000 * cores, 1, 1).selectExpr(
        "id AS row_id",
        f"concat(id DIV {250 * cores}, '.csv') AS file_name",
        "sha2(string(id), 512) AS booking_id",
    )
    raw_df = keys_df.crossJoin(
        landed(spark, {}).drop(*keys_df.columns).hint("broadcast")
    )
    raw_df.write.option("parquet.block.size", 1).parquet(path)

    def stage_spy(warehouse, batch_df, *args, **kwargs):
        task_counts.append(
            batch_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return stage(warehouse, batch_df, *args, **kwargs)

    monkeypatch.setattr(backlog, "stage", stage_spy)
    with default_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        with pytest.raises(Stopped):
            ingest_backlog(
                warehouse, spark.read.parquet(path), 2, lambda remaining: remaining == 0
            )
        ingest_backlog(warehouse, spark.read.parquet(path))
    assert len(task_counts) == 3 and min(task_counts) >= cores
    assert Summary.of(warehouse.read("ingest_runs")).total_rows == 1000 * cores


PARCELS_CONFIG = {
    "name": "parcels",
    "columns": [
        {"name": "number", "header": "Parcel No", "type": "integer", "nullable": False},
        {"name": "depot", "type": "text"},
        {"name": "kilos", "type": "number", "nullable": False, "fill": 1.5},
    ],
    "duplicate_key": ["number", "depot"],
}


def test_loads_new_source_from_config(spark, warehouse):
    schema = {
        "line": "int",
        "PARCEL NO": "string",
        "Depot": "string",
        "kilos": "string",
    }
    rows = [
        ("7", " hUB ", "NA"),
        ("7", "hUB", "2"),
        ("7", None, "3"),
        ("7.5", None, "?"),
    ]
    raw_df = literal_df(spark, schema, ((line, *row) for line, row in enumerate(rows)))
    load_source(warehouse, raw_df, SourceRules.of(PARCELS_CONFIG), order="line")
    loaded = collect_sorted(
        warehouse.read("parcels_loaded"), "line", "number", "depot", "kilos"
    )
    assert loaded == [(0, 7, "hUB", 1.5), (2, 7, None, 3.0)]
    assert values(warehouse.read("parcels_duplicate"), "line") == [1]
    assert values(warehouse.read("parcels_rejected"), "faults") == [
        ["number:type", "kilos:type"]
    ]
    with pytest.raises(ValueError, match="Missing required columns.*Parcel No"):
        load_source(
            warehouse,
            raw_df.drop("PARCEL NO"),
            SourceRules.of(PARCELS_CONFIG),
            order="line",
        )


@pytest.mark.parametrize("change", [{"name": "../up"}, {"duplicate_key": ["unknown"]}])
def test_invalid_config_raises(change):
    with pytest.raises(ValueError):
        SourceRules.of({**PARCELS_CONFIG, **change})
