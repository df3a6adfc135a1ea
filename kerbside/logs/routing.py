"""Route log records to the error log or the data log, and queue alerts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.moments import timestamp_literal, utc_now
from kerbside.session import run_concurrently
from kerbside.sources.tables import Dataset, Tables, union_by_name
from kerbside.warehouse.schema import ALERT_OUTBOX, DATA_LOG, ERROR_LOG
from kerbside.warehouse.store import TARGET_TABLE_COLUMN, Transaction, Warehouse


def store_log_records(warehouse: Warehouse, records: DataFrame) -> Transaction:
    """Append records at INFO and above to their log table, and copy critical ones to the outbox.

    Consumers of the alert outbox are responsible for delivering the alerts.
    """
    is_error = F.col("levelno") >= logging.ERROR
    routed_records = records.filter(F.col("levelno") >= logging.INFO).withColumns(
        {
            TARGET_TABLE_COLUMN: F.when(is_error, ERROR_LOG.name).otherwise(
                DATA_LOG.name
            ),
            "log_month": F.trunc(F.col("asctime").cast("date"), "month"),
            "created_at": timestamp_literal(utc_now()),
        }
    )
    alerts = routed_records.filter(F.col("levelno") >= logging.CRITICAL)
    with warehouse.transaction() as txn:
        txn.create(ERROR_LOG, DATA_LOG, ALERT_OUTBOX)
        append_tasks = [
            lambda: txn.append_routed([ERROR_LOG.name, DATA_LOG.name], routed_records),
            lambda: txn.append(ALERT_OUTBOX.name, alerts),
        ]
        run_concurrently(warehouse.spark, append_tasks)
    return txn


def log_records(tables: Tables) -> DataFrame:
    """Read a dataset's unrouted log records, or the union of a warehouse's two log tables."""
    if isinstance(tables, Dataset):
        return tables.read("log_records")
    return union_by_name(tables.read(table.name) for table in (ERROR_LOG, DATA_LOG))


def route_log_records(
    spark: SparkSession, dataset_dir: str, root: str | None = None
) -> DataFrame:
    """Store unrouted log records and return them with their target table and alert flag."""
    txn = store_log_records(
        Warehouse(spark, root), Dataset(spark, dataset_dir).read("log_records")
    )
    return union_by_name(
        txn.added(table.name).selectExpr(
            "log_id",
            f"'{table.name}' AS target_table",
            f"levelno >= {logging.CRITICAL} AS alert",
            "asctime",
            "levelname",
            "module",
            "lineno",
            "message",
        )
        for table in (ERROR_LOG, DATA_LOG)
    )
