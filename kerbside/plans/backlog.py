"""Resumable, idempotent ingestion of a large backlog of source files."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.measures import exact_total
from kerbside.operators.batches import assign_batch_number
from kerbside.plans.ingest import finalize_runs, stage, filter_unstaged
from kerbside.session import default_settings
from kerbside.sources.storage import Scratch
from kerbside.sources.tables import Dataset, union_by_name
from kerbside.warehouse.setup import init_warehouse
from kerbside.warehouse.store import Transaction, Warehouse

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_TASKS_PER_CORE = 2


class Stopped(Exception):
    """Raised when a stop is requested before the current batch is committed."""


def ingest_backlog(
    warehouse: Warehouse,
    records: DataFrame,
    waves: int = 1,
    should_stop: Callable[[int], bool] = lambda batches_left: False,
) -> None:
    """Load files with no completed run, oldest first, committing in up to ``waves`` batches.

    ``should_stop`` is called before each commit with the number of batches remaining after it.
    Restarting after a stop or a crash resumes exactly the runs that were not committed.
    """
    spark = warehouse.spark
    agg_exprs = ("min(row_id) low", "max(row_id) high", "count(*) size")
    with Scratch(spark, "backlog") as scratch:
        file_stats = scratch.materialize(
            records.groupBy("file_name").agg(*map(F.expr, agg_exprs))
        )
        (total_rows,) = file_stats.agg(F.sum("size")).first()
        pending = scratch.materialize(filter_unstaged(warehouse, file_stats))
        pending = pending.withColumn(
            "wave", assign_batch_number(pending, F.col("low"), waves)
        )
        batch_stats = pending.groupBy("wave").agg(
            F.min("low"), F.max("high"), F.sum("size")
        )
        remaining_batches = sorted(batch_stats.collect())

        def stop_if_requested(_: Transaction) -> None:
            if should_stop(len(remaining_batches)):
                raise Stopped(
                    f"Stopped with {len(remaining_batches) + 1} waves unfinished"
                )

        while remaining_batches:
            batch_number, min_row_id, max_row_id, batch_size = remaining_batches.pop(0)
            file_names = pending.filter(F.col("wave") == batch_number).select(
                "file_name"
            )
            # Filter on the row ID range so the scan can skip data blocks from other batches.
            records_in_range = records.filter(
                F.col("row_id").between(min_row_id, max_row_id)
            )
            batch_records = records_in_range.join(file_names, "file_name", "left_semi")
            # Scale the split count so that this batch's splits alone keep all cores busy.
            num_splits = (
                _TASKS_PER_CORE
                * spark.sparkContext.defaultParallelism
                * total_rows
                // batch_size
            )
            with default_settings(
                spark, {_MIN_PARTITIONS_CONF: str(min(num_splits, 2**31 - 1))}
            ):
                stage(
                    warehouse,
                    batch_records,
                    file_names,
                    before_commit=stop_if_requested,
                )
    finalize_runs(warehouse)


def reconcile_file_counts(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Reconcile each file's row count in the raw ``records`` with its staged and rejected rows."""
    snapshot = warehouse.current()
    dfs = [
        records.selectExpr("file_name", "true AS landed"),
        snapshot.read("stg_rejects").selectExpr("file_name", "true AS rejected"),
        snapshot.read("stg_rides").groupBy("file_name", "booking_id").count(),
    ]
    landed_count = F.count("landed")
    staged_count = exact_total("count")
    rejected_count = F.count("rejected")
    return (
        union_by_name(dfs)
        .groupBy("file_name")
        .agg(
            landed_count.alias("total_rows"),
            staged_count.alias("staged_rows"),
            rejected_count.alias("rejected_rows"),
            (landed_count - staged_count - rejected_count).alias("duplicate_rows"),
            F.count("booking_id").alias("staged_bookings"),
        )
    )


def ingest_resume_after_stop(
    spark: SparkSession, folder: str, root: str | None = None, waves: int = 2
) -> DataFrame:
    """Simulate a recovery: stop with the last batch written but uncommitted, then restart twice.

    The first restart completes the load, and the second is a no-op.
    """
    dataset = Dataset(spark, folder)
    records = dataset.read_for_parsing("raw_rides")
    interrupted = init_warehouse(spark, root)
    with suppress(Stopped):
        ingest_backlog(
            interrupted, records, waves, lambda batches_left: batches_left == 0
        )
    for _ in range(2):
        restarted = init_warehouse(spark, interrupted.root)
        ingest_backlog(restarted, records)
    return reconcile_file_counts(restarted, dataset.read("raw_rides"))
