"""Streaming data quality counters for total, rejected, duplicate and loaded records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.quality.rates import validation_results
from kerbside.session import cached
from kerbside.sources.tables import Dataset, Tables
from kerbside.streaming.feeds import DEFAULT_NUM_BATCHES, replay
from kerbside.streaming.sink import AVAILABLE_NOW, Trigger, upsert_sums, apply_batches
from kerbside.streaming.state import SEEN_COUNT_COLUMN, first_seen_rows, with_key_counts
from kerbside.warehouse.store import Table, Transaction, Warehouse

QUALITY_COUNTERS = Table(
    "quality_counters",
    {
        "received_date": "date",
        "total_rows": "bigint",
        "rejected_rows": "bigint",
        "loaded_rows": "bigint",
    },
)


def start_quality_counters(
    warehouse: Warehouse, records: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Count total, rejected and loaded raw records per day; the remainder are duplicates."""

    def update_counters(txn: Transaction, batch: DataFrame) -> None:
        with cached(batch):
            # Populate the cache first, or the two branches below compute some partitions twice.
            batch.write.format("noop").mode("append").save()
            new_bookings = first_seen_rows(
                batch.dropna(subset="booking_id"), ["booking_id"], ["arrival"]
            )
            deltas = (
                new_bookings.selectExpr("received_date", "1 AS loaded_rows"),
                batch.filter(F.isnull(SEEN_COUNT_COLUMN)).selectExpr(
                    "received_date",
                    "1 AS total_rows",
                    "int(is_rejected) AS rejected_rows",
                ),
            )
            upsert_sums(txn, QUALITY_COUNTERS, ["received_date"], *deltas)

    # The rows and their key counts share this shuffle, so records are scanned and validated once.
    # Spark reuses the exchange only if both need all its columns and none comes directly from
    # the source.
    validated = validation_results(records).selectExpr(
        "row_id AS arrival", "received_date", "is_rejected", "booking_id"
    )
    stream = with_key_counts(validated.repartition(*validated.columns), ["booking_id"])
    return apply_batches(
        stream, warehouse, "quality", [QUALITY_COUNTERS], update_counters, trigger
    )


def quality_counters(tables: Tables) -> DataFrame:
    """Return the current daily counters with a running total of loaded records."""
    return tables.read(QUALITY_COUNTERS.name).select(
        "received_date",
        "total_rows",
        "rejected_rows",
        F.expr("total_rows - rejected_rows - loaded_rows AS duplicate_rows"),
        "loaded_rows",
        F.sum("loaded_rows")
        .over(Window.orderBy("received_date"))
        .alias("loaded_so_far"),
    )


def stream_quality_counters(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the raw records as a stream and return the final quality counters."""
    warehouse = Warehouse(spark, root)
    records = Dataset(spark, folder).read_for_parsing("raw_rides")
    replay(warehouse, records, F.col("row_id"), start_quality_counters, batches)
    return quality_counters(warehouse)
