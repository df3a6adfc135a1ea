"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kerbside.plans.transfer import PRIMARY_KEYS, insert_staged
from kerbside.sources.tables import INPUT_COLUMNS, Dataset
from kerbside.streaming import alerts, counters, demand, feeds, inbox, loading, totals
from kerbside.warehouse.store import Snapshot, Warehouse
from tests.records import CSV_HEADER, csv_line, landed, staged
from tests.support import assert_matches_sql, run_sql, collect_sorted, values

STREAMS = (
    inbox.stream_ingest_files,
    loading.stream_ingest_rides,
    loading.stream_stage_to_core,
    counters.stream_quality_counters,
    demand.stream_hourly_demand,
    totals.stream_dashboard_totals,
    alerts.stream_log_alerts,
)


# Expected final contents of each side output table, as a predicate on the validated records.
SIDE_OUTPUTS = {
    loading.stream_ingest_rides: ("stg_rejects", "reject_reason IS NOT NULL"),
    demand.stream_hourly_demand: (
        "late_records",
        "booking_id.as_id IS NOT NULL AND received_at"
        " > booking_date.as_date + booking_time.as_time::TIME + INTERVAL 72 HOURS",
    ),
}


@pytest.fixture(scope="module")
def restarts(spark, awkward_folder, tmp_path_factory):
    """Crash each job just before its second batch commits, restart it, and crash it just after.

    Each job then runs twice more. Jobs run concurrently because a single job leaves cores idle.
    """
    original_commit = Warehouse._commit
    crash_points = {}

    def commit_or_crash(self, txn):
        changed_tables = [
            t for name, t in txn.tables.items() if t != txn.base.tables.get(name, t)
        ]
        has_stream_marker = any(
            marker.startswith("stream:") for t in changed_tables for marker in t.marks
        )
        is_batch_commit = len(changed_tables) > 1 and (
            has_stream_marker or "ingest_runs" in (t.name for t in changed_tables)
        )
        crash_point = (
            crash_points[self.root].pop(0)
            if is_batch_commit and crash_points.get(self.root)
            else None
        )
        if crash_point != "before":
            original_commit(self, txn)
        if crash_point:
            raise OSError("made-up crash")

    def run_with_restarts(stream, root):
        crash_points[root] = [None, "before", "after"]
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                stream(spark, awkward_folder, root)
        return Warehouse(spark, root), [
            stream(spark, awkward_folder, root) for _ in range(2)
        ]

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(Warehouse, "_commit", commit_or_crash)
        return {
            job: pool.submit(
                run_with_restarts, job, str(tmp_path_factory.mktemp("job"))
            )
            for job in STREAMS
        }


@pytest.mark.parametrize("stream", SIDE_OUTPUTS, ids=lambda stream: stream.__name__)
def test_late_records_and_rejects_are_written_exactly_once(
    awkward_folder, restarts, stream
):
    (warehouse, _), (table, condition) = restarts[stream].result(), SIDE_OUTPUTS[stream]
    expected = run_sql(
        awkward_folder, "SELECT row_id FROM (${checked_rides}) WHERE " + condition
    )
    assert values(warehouse.read(table), "row_id") == sorted(
        row_id for (row_id,) in expected
    )


def test_file_ingest_loads_or_rejects_each_file_exactly_once(tmp_path, warehouse):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "empty.csv").touch()
    for day, ids in enumerate([("B1", "B2"), ("B2", "B3")]):
        lines = [CSV_HEADER, *(csv_line(booking_id, day) for booking_id in ids)]
        (folder / f"day [{day}].csv").write_text("\n".join(lines))
        inbox.start_file_ingest(warehouse, folder).awaitTermination()
    assert values(warehouse.read("stg_rides"), "line_no") == [2, 2, 3, 3]
    bookings = collect_sorted(warehouse.read("bookings"), "booking_id", "booking_value")
    assert bookings == [("B1", 0), ("B2", 0), ("B3", 1)]
    assert values(warehouse.read("ingest_runs"), "outcome") == [
        "finished",
        "finished",
        "refused",
    ]


@pytest.mark.parametrize(
    ("start", "rows", "source", "target"),
    [
        (loading.start_staging, landed, "raw_rides", "stg_rides"),
        (loading.start_transfer, staged, "stg_rides", "bookings"),
    ],
)
def test_micro_batch_does_not_scan_existing_data(
    tmp_path, warehouse, monkeypatch, start, rows, source, target
):
    scanned_parts = set()
    original_scan = Snapshot._scan
    folder = str(tmp_path / "inbox")
    monkeypatch.setattr(
        Snapshot,
        "_scan",
        lambda *args: scanned_parts.update(args[2]) or original_scan(*args),
    )
    for ids in (("B1", "B2"), ("B2", "B3")):
        existing_parts = {
            part
            for t in (target, *PRIMARY_KEYS)
            for part in warehouse.current().table(t).parts
        }
        scanned_parts.clear()
        rows(warehouse.spark, *({"booking_id": key} for key in ids)).write.parquet(
            folder, "append"
        )
        stream_df = feeds.watch_folder(warehouse.spark, folder, INPUT_COLUMNS[source])
        start(warehouse, stream_df).awaitTermination()
    assert not scanned_parts & existing_parts
    assert (
        values(warehouse.read(target), "booking_id") == ["B1", "B2", "B3"]
        and scanned_parts & existing_parts
    )


def test_quality_counters_read_each_record_once(spark, tmp_path, warehouse):
    folder = str(tmp_path / "inbox")
    next_day = {"received_at": "2025-01-03 00:00:00"}
    batches = [
        [{**next_day, "row_id": 9}, {}, {"row_id": 2}, {"booking_id": None}],
        [
            {"booking_id": "B2", "booking_value": "-1"},
            {"booking_id": "B3", "received_at": None},
        ],
        [],
        [next_day, {**next_day, "booking_id": "B2"}],
    ]
    rows_read = []
    for batch in batches:
        landed(spark, *batch).write.parquet(folder, "append")
        stream_df = feeds.watch_folder(spark, folder, INPUT_COLUMNS["raw_rides"])
        query = counters.start_quality_counters(warehouse, stream_df)
        query.awaitTermination()
        rows_read.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    counters_df = counters.quality_counters(warehouse).withColumn(
        "received_date", F.day("received_date")
    )
    assert collect_sorted(counters_df) == [
        (None, 1, 0, 0, 1, 1),
        (2, 4, 2, 1, 1, 2),
        (3, 3, 0, 2, 1, 3),
    ]
    assert rows_read == [len(batch) for batch in batches]


def test_transfer_stream_deduplicates_against_rows_from_other_jobs(
    spark, tmp_path, warehouse
):
    folder = str(tmp_path / "inbox")
    for streamed_id, inserted_id in (("B1", "B3"), ("B2", "B4"), ("B3", "B5")):
        staged(spark, {"booking_id": streamed_id}).write.parquet(folder, "append")
        stream_df = feeds.watch_folder(spark, folder, INPUT_COLUMNS["stg_rides"])
        loading.start_transfer(warehouse, stream_df).awaitTermination()
        with warehouse.transaction() as txn:
            insert_staged(txn, staged(spark, {"booking_id": inserted_id}))
    assert values(warehouse.read("bookings"), "booking_id") == [
        "B1",
        "B2",
        "B3",
        "B4",
        "B5",
    ]


def test_dashboard_totals_handle_out_of_order_versions(
    spark, warehouse, awkward_folder
):
    versions_df = Dataset(spark, awkward_folder).read("stg_rides")
    arrival_order = F.hash("booking_id", "ingestion_ts")
    feeds.replay(
        warehouse, versions_df, arrival_order, totals.start_dashboard_totals, batches=4
    )
    totals_df = warehouse.read("dashboard_totals").withColumn(
        "revenue", F.expr("double(revenue)")
    )
    assert_matches_sql(totals_df, awkward_folder, "stream_dashboard_totals")
