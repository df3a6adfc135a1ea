"""Exactly-once ingestion of files as they arrive in a folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.measures import exact_total, sum_or_zero
from kerbside.operators.dedup import keep_first
from kerbside.plans.deliveries import ingest_deliveries
from kerbside.plans.ingest import FAILED, FINISHED, REFUSED, STAGED, recorded_files
from kerbside.sources.archive import Archive
from kerbside.sources.files import Delivery, exclude_recorded, find_deliveries
from kerbside.sources.tables import Dataset, Tables, union_by_name
from kerbside.streaming.feeds import DEFAULT_NUM_BATCHES, feed_batches
from kerbside.streaming.sink import AVAILABLE_NOW, Trigger, for_each_batch
from kerbside.warehouse.schema import RUN_COUNTS, arrival_order
from kerbside.warehouse.setup import init_warehouse
from kerbside.warehouse.store import Warehouse

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_file_ingest(
    warehouse: Warehouse,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    files_per_batch: int | None = 1000,
    find: Callable[[SparkSession, Sequence[str]], list[Delivery]] = find_deliveries,
) -> StreamingQuery:
    """Ingest each CSV or JSON Lines file arriving under ``folder``, or record its name as refused.

    Files must arrive fully written. Each is a separate run, and the run ledger prevents a retried
    batch from loading it twice. Spark skips empty and hidden files, so those are refused each time
    the job starts.
    """
    spark = warehouse.spark

    def find_new_deliveries(paths: Sequence[str]) -> list[Delivery]:
        recorded = recorded_files(warehouse, (STAGED, FINISHED, REFUSED))
        return exclude_recorded(find(spark, paths), recorded)

    def ingest_batch(batch: DataFrame, _: int) -> None:
        ingest_deliveries(
            warehouse, find_new_deliveries(sorted(row.path for row in batch.collect()))
        )

    if invalid_deliveries := [
        delivery for delivery in find_new_deliveries([str(folder)]) if delivery.error
    ]:
        ingest_deliveries(warehouse, invalid_deliveries)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    paths = reader.load(str(folder), recursiveFileLookup=True, **options).select("path")
    return for_each_batch(paths, warehouse, "files", ingest_batch, trigger)


def file_report(tables: Tables) -> DataFrame:
    """Report each file's outcome, row counts, and the core bookings and customers it added."""
    staged = tables.read("stg_rides")
    order_by = arrival_order(staged)

    def with_first_file(table: str, key: str, *columns: str) -> DataFrame:
        first_rows = keep_first(staged.select(key, *order_by), [key], order_by)
        return (
            tables.read(table).join(first_rows, key).select("file_name", key, *columns)
        )

    dfs = [
        tables.read("ingest_runs").filter(F.col("outcome") != FAILED),
        with_first_file("bookings", "booking_id", "booking_value"),
        with_first_file("customers", "customer_id"),
    ]
    return (
        union_by_name(dfs)
        .groupBy("file_name")
        .agg(
            F.max("outcome").alias("outcome"),
            *(
                exact_total(column).alias(column)
                for column in RUN_COUNTS
                if column != "total_rows"
            ),
            F.count("booking_id").alias("new_bookings"),
            sum_or_zero("booking_value").alias("new_value"),
            F.count("customer_id").alias("new_customers"),
        )
    )


def stream_ingest_files(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay archived files into a watched folder in name order and return a per-file report."""
    warehouse = init_warehouse(spark, root)
    archive = Archive(Dataset(spark, folder).read("ride_file_lines"))
    start_query = partial(
        start_file_ingest, warehouse, files_per_batch=None, find=archive.find
    )
    feed_batches(
        warehouse, "files", partial(archive.lay_out, batches=batches), start_query
    )
    return file_report(warehouse.current())
