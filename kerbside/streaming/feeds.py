"""Where streams come from: a watched folder, or stored data played back through one."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.batches import assign_batch_number
from kerbside.sources.storage import Folder
from kerbside.sources.tables import Columns, to_ddl
from kerbside.warehouse.store import Warehouse

DEFAULT_NUM_BATCHES = 3


def watch_folder(spark: SparkSession, folder: str, columns: Columns) -> DataFrame:
    """The stream of Parquet files that appear anywhere under ``folder``."""
    return spark.readStream.schema(to_ddl(columns)).parquet(
        str(folder), recursiveFileLookup=True
    )


def replay(
    warehouse: Warehouse,
    rows: DataFrame,
    order: Column,
    start: Callable[[Warehouse, DataFrame], StreamingQuery],
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Backfill a streaming job: ``deliver`` stored ``rows`` in batches of rising ``order``."""

    def lay_out(folder: str) -> None:
        numbered = rows.withColumn("batch", assign_batch_number(rows, order, batches))
        # A batch's rows lie together in the table. Dealt out, each batch can occupy the cluster.
        files = warehouse.spark.sparkContext.defaultParallelism
        numbered.repartition(files).write.parquet(folder, partitionBy="batch")

    def start_on(inbox: str) -> StreamingQuery:
        return start(warehouse, watch_folder(warehouse.spark, inbox, dict(rows.dtypes)))

    feed_batches(warehouse, start.__name__, lay_out, start_on)


def feed_batches(
    warehouse: Warehouse,
    name: str,
    lay_out: Callable[[str], None],
    start: Callable[[str], StreamingQuery],
) -> None:
    """Move the ``batch=<n>`` folders that ``lay_out`` writes into a job's inbox, one at a time.

    The job is started anew for each and resumes from its checkpoint, as it would under a scheduler.
    The batches are written once and lie in the warehouse with the checkpoint, so a later call
    delivers only those that are still waiting.
    """
    spark = warehouse.spark
    feed = Folder(warehouse.spark, f"{warehouse.root}/_feeds/{name}")
    if not feed.contains("waiting"):
        draft = Folder(spark, f"{feed.path}/draft-{uuid.uuid4().hex}")
        lay_out(f"{draft.path}/waiting")
        draft.hand_over("waiting", feed)
    waiting = Folder(spark, f"{feed.path}/waiting")
    inbox = Folder(spark, f"{feed.path}/inbox")
    inbox.create()
    batches = sorted(
        (batch for batch in waiting.names() if batch.startswith("batch=")), key=len
    )
    if inbox.names() or not batches:
        start(inbox.path).awaitTermination()
    for batch in batches:
        waiting.hand_over(batch, inbox)
        start(inbox.path).awaitTermination()
