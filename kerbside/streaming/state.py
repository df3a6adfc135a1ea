"""Stateful deduplication whose per-batch cost does not grow with the stream's history.

A disk-backed state store keeps a cumulative row count per key and emits it for the keys in the
current batch. A key is new if its count in the batch equals its cumulative count. Unlike
``dropDuplicates``, counting pre-aggregates hot keys before the shuffle and lets us choose which
row to keep.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.dedup import keep_first
from kerbside.session import default_settings, runs_on_one_machine
from kerbside.sources.storage import Folder
from kerbside.sources.tables import union_by_name

# Holds the cumulative row count per key. Set on count rows and null on input rows.
SEEN_COUNT_COLUMN = "times_seen"

_SETTINGS = "spark.sql.streaming"
_CLASSES = "org.apache.spark.sql.execution.streaming"


def disk_state_store(
    spark: SparkSession, checkpoint: str
) -> AbstractContextManager[None]:
    """Temporarily configure RocksDB for a stream whose state never expires and may exceed memory."""
    settings = {
        f"{_SETTINGS}.stateStore.providerClass": f"{_CLASSES}.state.RocksDBStateStoreProvider",
        f"{_SETTINGS}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_SETTINGS}.stateStore.rocksdb.boundedMemoryUsage": "true",
        # RocksDB would otherwise preallocate several megabytes per partition, however small.
        f"{_SETTINGS}.stateStore.rocksdb.allowFAllocate": "false",
    }
    if Folder(spark, checkpoint).is_mounted():
        # On a mounted filesystem, the default manager adds no atomicity and runs several shell
        # commands per file.
        manager = f"{_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
        settings[f"{_SETTINGS}.checkpointFileManagerClass"] = manager
    if runs_on_one_machine(spark):
        # State partitions are never coalesced, and the default of 200 is too many for a few cores.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return default_settings(spark, settings)


def with_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the stream with one row per key that holds the key's cumulative row count."""
    return union_by_name(
        [df, df.groupBy(*keys).agg(F.count("*").alias(SEEN_COUNT_COLUMN))]
    )


def first_seen_rows(
    batch: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return each new key's first row and ``copies`` count from a ``with_key_counts`` batch."""
    counts = {
        "copies": F.count_if(F.isnull(SEEN_COUNT_COLUMN)),
        "ever": F.max(SEEN_COUNT_COLUMN),
    }
    first_rows = keep_first(batch, keys, [SEEN_COUNT_COLUMN, *order_by], **counts)
    return first_rows.filter("copies = coalesce(ever, copies)").drop(
        SEEN_COUNT_COLUMN, "ever"
    )
