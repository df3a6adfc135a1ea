"""Entry point for scheduled runs: setup, optional ingestion, optional analyses and logging."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.analytics.suite import run_analyses
from kerbside.logs.handler import stored_log
from kerbside.plans.ingest import Summary, ingest_records
from kerbside.sources.tables import Dataset, union_by_name
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import VEHICLE
from kerbside.warehouse.setup import import_tables, init_warehouse
from kerbside.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The outcome of a pipeline run."""

    summary: Summary | None = None
    failed_analyses: tuple[str, ...] = ()
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        """Whether all requested steps completed successfully."""
        return self.error is None and not self.failed_analyses


def run(
    warehouse: Warehouse,
    ingest: Callable[[Warehouse], DataFrame] | None = None,
    analyze: bool = False,
) -> RunResult:
    """Run ``ingest``, a job that returns ledger rows, and then the analyses; each is optional.

    Exceptions are logged as critical, which triggers an alert, and are returned instead of raised.
    """
    summary, failed_analyses = None, ()
    with stored_log(warehouse):
        logger.info("Job accepted")
        try:
            if ingest:
                start_time = time.monotonic()
                summary = Summary.of(ingest(warehouse))
                logger.info(summary.log_line(time.monotonic() - start_time))
            if analyze:
                failed_analyses = tuple(run_analyses(warehouse.current(), warehouse))
        except Exception as error:
            logger.exception("The job failed")
            logger.critical("Run aborted")
            return RunResult(summary, failed_analyses, error)
        finally:
            logger.info("Job closed")
    return RunResult(summary, failed_analyses)


def ingest_and_analyze(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest the raw records into a copy of the core tables, run all analyses, and return the
    refreshed revenue and the number of newly loaded rides per vehicle type.
    """
    dataset = Dataset(spark, folder)
    warehouse = import_tables(init_warehouse(spark, root), dataset)
    snapshot_before = warehouse.current()
    records = dataset.read_for_parsing("raw_rides")
    result = run(
        warehouse, lambda target: ingest_records(target, records), analyze=True
    )
    if not result.succeeded:
        raise result.error or RuntimeError(f"Failed analyses: {result.failed_analyses}")

    snapshot_after = warehouse.current()
    new_bookings = snapshot_after.read(
        "bookings", after=snapshot_before.position("bookings")
    )
    bookings = union_by_name(
        [
            snapshot_before.read("bookings"),
            new_bookings.withColumn("is_new", F.lit(True)),
        ]
    )
    return (
        with_lookup_names(bookings, snapshot_after, VEHICLE, how="inner")
        .groupBy("vehicle_type_name")
        .agg(
            F.count("*").alias("ride_count"),
            F.count("is_new").alias("new_rides"),
            F.sum("booking_value").cast("double").alias("revenue"),
        )
    )
