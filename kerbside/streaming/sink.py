"""Exactly-once sink that writes streaming micro-batches to a warehouse."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.measures import exact_total
from kerbside.functions.moments import utc_now
from kerbside.plans.ingest import FINISHED, record_failure, with_elapsed_seconds
from kerbside.sources.tables import literal_df, union_by_name
from kerbside.streaming.state import disk_state_store
from kerbside.warehouse.store import Table, Transaction, Warehouse

# Arguments for ``DataStreamWriter.trigger``. The default processes all available data, then stops.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

_BATCH_RUN_SCHEMA = {
    "batch": "bigint",
    "started_at": "timestamp_ntz",
    "outcome": "string",
}

# Starting a query temporarily overrides session config and registers callbacks, so it needs a lock.
_START_LOCK = threading.Lock()


def apply_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    tables: Sequence[Table],
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start stream ``name``, writing to ``tables`` via ``process_batch`` in one commit per batch.

    The ``<name>_batches`` table records each attempt as finished or failed, with its timing. A
    batch is marked finished in the same commit as its rows, so it is skipped if Spark replays it.
    """
    ledger = Table(
        f"{name}_batches", {**_BATCH_RUN_SCHEMA, "error": "string", "seconds": "double"}
    )
    bookmark = f"stream:{name}"
    with warehouse.transaction() as setup_txn:
        setup_txn.create(ledger, *tables)

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        run = literal_df(
            warehouse.spark,
            _BATCH_RUN_SCHEMA,
            [(batch_id, utc_now().isoformat(), FINISHED)],
        )
        try:
            with warehouse.transaction() as txn:
                if batch_id > txn.table(ledger.name).marks.get(bookmark, -1):
                    process_batch(txn, batch)
                    txn.append(ledger.name, with_elapsed_seconds(run))
                    txn.mark(ledger.name, bookmark, batch_id)
                else:
                    # Stateful operators commit their state only when the batch is fully consumed.
                    batch.write.format("noop").mode("append").save()
        except Exception as error:
            record_failure(warehouse, ledger.name, run, error)
            raise

    return for_each_batch(stream, warehouse, name, apply_once, trigger)


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, checkpointed in the warehouse so the two stay consistent."""
    writer = stream.writeStream.outputMode("update").trigger(**trigger)
    checkpoint = f"{warehouse.root}/_streams/{name}"
    with _START_LOCK, disk_state_store(stream.sparkSession, checkpoint):
        return writer.foreachBatch(process_batch).start(checkpointLocation=checkpoint)


def upsert_sums(
    txn: Transaction, table: Table, keys: Sequence[str], *deltas: DataFrame
) -> None:
    """Add ``deltas`` to an aggregate table by key, dropping groups whose first sum column is 0."""
    sum_columns = [column for column in table.columns if column not in keys]
    totals = (
        union_by_name([txn.read(table.name), *deltas])
        .groupBy(*keys)
        .agg(*(exact_total(column).alias(column) for column in sum_columns))
    )
    txn.replace(table.name, totals.filter(F.col(sum_columns[0]) != 0))
