"""Test transactions over Parquet directories, and scratch space."""

from __future__ import annotations

import time
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from kerbside.session import default_settings, run_concurrently
from kerbside.sources import storage
from kerbside.sources.storage import CHECKPOINT_SETTING, Scratch, scratch_folder
from kerbside.sources.tables import Dataset
from kerbside.warehouse.schema import CORE_TABLE_NAMES
from kerbside.warehouse.setup import import_tables, init_warehouse
from kerbside.warehouse.store import (
    TARGET_TABLE_COLUMN,
    ConcurrentModificationError,
    Table,
    Warehouse,
    open_tables,
)
from tests.support import files_under, collect_sorted, values

LEFT = Table("left", {"id": "bigint", "note": "string"})
RIGHT = Table("right", {"id": "bigint", "small": "tinyint"})


@pytest.fixture
def store(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "store"))
    with store.transaction() as txn:
        txn.create(LEFT, RIGHT)
    return store


def test_changes_become_visible_atomically_on_commit(spark, store):
    reader = Warehouse(spark, store.root)
    with store.transaction() as txn:
        txn.append("left", spark.range(3))
        txn.append("right", txn.read("left"))
        assert reader.read("left").isEmpty()
    assert reader.read("left").count() == reader.read("right").count() == 3


def test_failed_write_rolls_back_transaction(spark, store):
    with pytest.raises(Exception, match="CAST_OVERFLOW"), store.transaction() as txn:
        txn.append("left", spark.range(3))
        txn.append("right", spark.range(300).selectExpr("id AS small"))
    assert store.read("left").isEmpty() and store.read("right").isEmpty()


def test_append_conforms_rows_to_table_schema(spark, store):
    with store.transaction() as txn:
        txn.append("left", spark.range(1).selectExpr("'x' AS extra", "int(id) AS id"))
    assert store.read("left").dtypes == list(LEFT.columns.items())
    assert collect_sorted(store.read("left")) == [(0, None)]


def test_append_without_rows_or_matching_columns_commits_nothing(spark, store, caplog):
    version = store.current().version
    with store.transaction() as txn:
        txn.append("left", spark.range(0))
        txn.append("right", spark.range(3).toDF("other"))
    assert store.current().version == version
    assert "share no column with right" in caplog.text


def test_routed_rows_are_cast_only_to_their_target_schema(spark, store):
    df = spark.range(0, 400, 100).selectExpr(
        "id",
        "id AS small",
        "'n' AS note",
        f"IF(id < 128, 'right', 'left') AS `{TARGET_TABLE_COLUMN}`",
    )
    with store.transaction() as txn:
        txn.append_routed(["left", "right"], df)
    assert collect_sorted(store.read("left")) == [(200, "n"), (300, "n")]
    assert collect_sorted(store.read("right")) == [(0, 0), (100, 100)]


def test_overwrite_preserves_existing_snapshots_and_files(spark, store):
    old_df = store.save("left", spark.range(2))
    files = files_under(store.root)
    version = store.current().version
    assert values(store.save("left", old_df.selectExpr("id + 10 AS id")), "id") == [
        10,
        11,
    ]
    assert (
        values(old_df, "id") == values(store.at(version).read("left"), "id") == [0, 1]
    )
    assert files < files_under(store.root)


def test_every_version_is_readable_from_incremental_commits(spark, store):
    for i in range(40):
        with store.transaction() as txn:
            txn.link("left", f"part-{i}")
            txn.mark("left", f"mark-{i}", i)
    for version in range(1, 42):
        table = Warehouse(spark, store.root).at(version).table("left")
        assert table.parts == [f"part-{i}" for i in range(version - 1)]
        assert list(table.marks.values()) == list(range(version - 1))
    commit_files = Path(store.root).rglob("*.json")
    assert sum(path.read_text().count("part-") for path in commit_files) < 4 * 40


def test_concurrent_transactions_on_different_tables_both_commit(spark, store):
    with store.transaction() as outer_txn:
        outer_txn.append("left", spark.range(1))
        with Warehouse(spark, store.root).transaction() as inner_txn:
            inner_txn.append("right", spark.range(2))
    assert (store.read("left").count(), store.read("right").count()) == (1, 2)


def test_transaction_with_stale_read_cannot_commit(spark, store):
    with pytest.raises(ConcurrentModificationError), store.transaction() as outer_txn:
        outer_txn.append(
            "left", spark.range(5).join(outer_txn.read("right"), "id", "left_anti")
        )
        with store.transaction() as inner_txn:
            inner_txn.append("right", spark.range(2))
    assert store.read("left").isEmpty()


def test_partitioned_table_supports_partition_pruning(spark, store):
    df = spark.range(9).selectExpr(
        "id", "DATE '2024-01-01' + nullif(int(id % 3), 2) AS day"
    )
    stored_df = store.save("days", df, divided_by="day")
    assert collect_sorted(stored_df) == collect_sorted(df)
    filtered_df = stored_df.filter(stored_df.day == date(2024, 1, 2))
    assert (
        "PartitionFilters: [isnotnull(day"
        in filtered_df._jdf.queryExecution().toString()
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, store):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) id", "int(id % 900 = 0) AS day"
    )
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        stored_df = store.save("days", df, divided_by="day")
    files_per_day = Counter(Path(path).parent.name for path in stored_df.inputFiles())
    assert files_per_day["day=0"] >= 4 and files_per_day["day=1"] == 1


def test_partitioned_write_succeeds_when_concurrent_routed_write_ends_first(
    spark, store, tmp_path
):
    def wait_for(signal):
        deadline = time.monotonic() + 30
        while not (tmp_path / signal).exists() and time.monotonic() < deadline:
            time.sleep(0.05)

    def make_blocking_df(signal, until):
        def signal_and_wait(batches):
            (tmp_path / signal).touch()
            wait_for(until)
            yield from batches

        return spark.range(0, 9, 1, 1).mapInArrow(signal_and_wait, "id long")

    def write_routed():
        df = make_blocking_df("routing", until="dividing").selectExpr(
            "id", f"'left' AS `{TARGET_TABLE_COLUMN}`"
        )
        with store.transaction() as txn:
            txn.append_routed(["left", "right"], df)
        (tmp_path / "routed").touch()

    def write_partitioned():
        wait_for("routing")
        df = make_blocking_df("dividing", until="routed").selectExpr(
            "id", "int(id % 2) AS day"
        )
        store.save("days", df, divided_by="day")

    run_concurrently(spark, [write_routed, write_partitioned])
    assert (
        values(store.read("left"), "id")
        == values(store.read("days"), "id")
        == list(range(9))
    )


def test_routed_write_succeeds_when_concurrent_routed_write_ends_first(
    spark, store, tmp_path
):
    def wait_for(signal):
        deadline = time.monotonic() + 30
        while not (tmp_path / signal).exists():
            assert time.monotonic() < deadline
            time.sleep(0.05)

    def write_routed(table_names, signal, until):
        def signal_and_wait(batches):
            (tmp_path / signal).touch()
            wait_for(until)
            yield from batches

        # The shuffle makes the job block after the write is planned but before it starts.
        df = (
            spark.range(0, 40, 1, 1)
            .mapInArrow(signal_and_wait, "id long")
            .repartition(1)
        )
        target_expr = f"IF(id % 2 = 0, '{table_names[0]}', '{table_names[1]}') AS `{TARGET_TABLE_COLUMN}`"
        with store.transaction() as txn:
            txn.create(*(Table(name, {"id": "bigint"}) for name in table_names))
            txn.append_routed(table_names, df.selectExpr("id", target_expr))

    def run_first_write():
        write_routed(["left", "right"], "first_began", until="second_began")
        (tmp_path / "first_ended").touch()

    def run_second_write():
        wait_for("first_began")
        write_routed(["even", "odd"], "second_began", until="first_ended")

    run_concurrently(spark, [run_first_write, run_second_write])
    for name, start in {"left": 0, "right": 1, "even": 0, "odd": 1}.items():
        assert values(store.read(name), "id") == list(range(start, 40, 2))


def test_init_warehouse_and_import_tables_are_idempotent(
    spark, tmp_path, awkward_folder
):
    dataset = Dataset(spark, awkward_folder)
    warehouse = import_tables(init_warehouse(spark, str(tmp_path)), dataset, copy=False)
    files = files_under(tmp_path)
    import_tables(init_warehouse(spark, warehouse.root), dataset, CORE_TABLE_NAMES)
    assert files_under(tmp_path) == files
    assert collect_sorted(
        open_tables(spark, str(tmp_path)).read("bookings")
    ) == collect_sorted(dataset.read("bookings"))


def test_tables_can_be_queried_with_sql(spark, store):
    store.save("numbers", spark.range(5))
    store.current().register_views()
    assert values(
        spark.sql("SELECT * FROM numbers WHERE id > :low", {"low": 2}), "id"
    ) == [3, 4]


def test_scratch_space_uses_shared_storage_and_deletes_only_its_own_files(spark):
    retained_df = Scratch(spark, "test").materialize(spark.range(1))
    with Scratch(spark, "test") as scratch:
        path = scratch.new_path()
        spark.range(1).write.parquet(path)
    assert path.startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert not Path(path).exists()
    assert retained_df.count() == 1


def test_scratch_folder_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "spark.unset.dir")
    monkeypatch.setattr(storage, "runs_on_one_machine", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch_folder(spark, "test")
