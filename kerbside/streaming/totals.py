"""Streaming dashboard totals, where a correction replaces a booking's previous contribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.moments import period_index
from kerbside.sources.tables import Dataset
from kerbside.streaming.feeds import DEFAULT_NUM_BATCHES, replay
from kerbside.streaming.sink import AVAILABLE_NOW, Trigger, upsert_sums, apply_batches
from kerbside.warehouse.lookups import COMPLETED
from kerbside.warehouse.store import Table, Transaction, Warehouse

_TOTALS_FIELDS = (
    "booking_id",
    "booking_date",
    "vehicle_type",
    "booking_status",
    "booking_value",
)
DASHBOARD_TOTALS = Table(
    "dashboard_totals",
    {
        "booking_date": "date",
        "vehicle_type": "string",
        "booking_count": "bigint",
        "completed_count": "bigint",
        "revenue": "decimal(28,2)",
    },
)


def start_dashboard_totals(
    warehouse: Warehouse, staged: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain daily totals over each booking's latest version, regardless of arrival order.

    The state holds one entry per booking and load, tagged with its batch timestamp. Duplicates
    within a load are merged before the shuffle. For each booking in a batch, the latest version
    is added to the totals and the previous latest version is retracted.
    """

    def update_totals(txn: Transaction, deltas: DataFrame) -> None:
        upsert_sums(txn, DASHBOARD_TOTALS, ["booking_date", "vehicle_type"], deltas)

    completed = f"int(booking_status <=> '{COMPLETED}') AS completed"
    version = f"(ingestion_ts, booking_date, vehicle_type, {completed}, booking_value, batch_time)"
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across retries.
    deltas = (
        staged.filter("booking_id IS NOT NULL")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("booking_id")
        .agg(F.expr(f"collect_set({version}) AS versions"))
        .withColumn("now", F.current_timestamp())
        .selectExpr(
            "versions",
            "filter(versions, version -> version.batch_time != now) AS earlier",
        )
        .selectExpr(
            "stack(2, 1, array_max(versions), -1, array_max(earlier)) AS (sign, version)"
        )
        .filter("version IS NOT NULL")
        .selectExpr(
            "version.booking_date",
            "version.vehicle_type",
            "sign AS booking_count",
            "sign * version.completed AS completed_count",
            "sign * version.booking_value AS revenue",
        )
    )
    return apply_batches(
        deltas, warehouse, "dashboard", [DASHBOARD_TOTALS], update_totals, trigger
    )


def stream_dashboard_totals(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the staged loads as a stream and return the final daily totals."""
    warehouse = Warehouse(spark, root)
    staged = (
        Dataset(spark, folder).read("stg_rides").select(*_TOTALS_FIELDS, "ingestion_ts")
    )
    ingestion_period = period_index("ingestion_ts")
    replay(warehouse, staged, ingestion_period, start_dashboard_totals, batches)
    totals = warehouse.read(DASHBOARD_TOTALS.name)
    return totals.withColumn("revenue", F.col("revenue").cast("double"))
