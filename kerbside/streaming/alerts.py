"""Windowed alerting on the stream of log records."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.moments import period_index
from kerbside.sources.storage import Scratch
from kerbside.sources.tables import Dataset, union_by_name
from kerbside.streaming.feeds import DEFAULT_NUM_BATCHES, replay
from kerbside.streaming.sink import AVAILABLE_NOW, Trigger, apply_batches
from kerbside.streaming.state import first_seen_rows, with_key_counts
from kerbside.warehouse.store import Table, Transaction, Warehouse

# Minimum log level included in each count.
_COUNT_LOG_LEVELS = {
    "record_count": logging.INFO,
    "error_count": logging.ERROR,
    "critical_count": logging.CRITICAL,
}
WINDOW_COUNTS = Table(
    "window_counts",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        **dict.fromkeys(_COUNT_LOG_LEVELS, "bigint"),
        "first_error_at": "timestamp_ntz",
    },
    month_of="window_start",
)
WINDOW_ALERTS = replace(WINDOW_COUNTS, name="window_alerts")


def start_log_alerts(
    warehouse: Warehouse,
    records: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    min_errors: int = 3,
) -> StreamingQuery:
    """Upsert an alert per ten-minute window with a critical record or >= ``min_errors`` errors."""
    logs = records.filter(F.col("levelno") >= logging.INFO).select(
        "asctime", "levelno", "module", F.unhex(F.sha2("message", 256)).alias("digest")
    )

    def update_outbox(txn: Transaction, batch: DataFrame) -> None:
        with Scratch(txn.spark, "windows") as scratch:
            deltas = scratch.materialize(
                _aggregate_windows(
                    _assign_windows(first_seen_rows(batch, logs.columns))
                )
            )
            changed_keys = deltas.select("window_start")
            previous_counts = txn.remove(WINDOW_COUNTS.name, changed_keys)
            windows = scratch.materialize(
                _aggregate_windows(union_by_name([previous_counts, deltas]))
            )
            txn.append(WINDOW_COUNTS.name, windows)
            txn.remove(WINDOW_ALERTS.name, changed_keys)
            alerts = windows.filter(
                f"critical_count > 0 OR error_count >= {min_errors}"
            )
            txn.append(WINDOW_ALERTS.name, alerts)

    stream = with_key_counts(logs, logs.columns)
    tables = [WINDOW_COUNTS, WINDOW_ALERTS]
    return apply_batches(stream, warehouse, "alerts", tables, update_outbox, trigger)


def stream_log_alerts(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the log records in ``created_at`` order and return the alert outbox."""
    warehouse = Warehouse(spark, root)
    records = Dataset(spark, folder).read("log_records")
    created_period = period_index("created_at")
    replay(warehouse, records, created_period, start_log_alerts, batches)
    return warehouse.read(WINDOW_ALERTS.name)


def _assign_windows(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "window", F.window("asctime", "10 minutes", "5 minutes")
    ).selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        *(
            f"int(levelno >= {level}) AS {name}"
            for name, level in _COUNT_LOG_LEVELS.items()
        ),
        f"IF(levelno >= {logging.ERROR}, asctime, NULL) AS first_error_at",
    )


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    first_error = F.min("first_error_at").alias("first_error_at")
    counts = (F.sum(name).alias(name) for name in _COUNT_LOG_LEVELS)
    return windows.groupBy("window_start", "window_end").agg(*counts, first_error)
