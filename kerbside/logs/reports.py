"""Application log reports: record lookup, run statistics and error bursts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.measures import exact_total, safe_divide, sum_or_zero
from kerbside.functions.moments import period_index, timestamp_literal
from kerbside.logs.routing import log_records
from kerbside.warehouse.store import Source, open_tables

# Messages logged at the end of a run.
RUN_ABORTED = "Run aborted"
RUN_COMPLETE = "Run complete"
RUN_SUMMARY_PATTERN = (
    r"\ARun complete \| rows: (\d{1,12}) \| loaded: (\d{1,12}) \| rejected: (\d{1,12})"
    r" \| duplicates: (\d{1,12}) \| seconds: (\d{1,12}(?:\.\d+)?)\z"
)
_SUMMARY_COUNTS = ("total_rows", "loaded_rows", "rejected_rows", "duplicate_rows")


def log_lookup(
    spark: SparkSession,
    source: Source,
    start: datetime = datetime(2024, 10, 28),
    end: datetime = datetime(2024, 11, 18),
    levels: Sequence[str] = ("WARNING", "ERROR", "CRITICAL"),
) -> DataFrame:
    """Return records at the given levels in ``[start, end)``, with each message's first line."""
    records = log_records(open_tables(spark, source))
    if "log_month" in records.columns:
        records = records.filter(
            F.col("log_month").between(start.date().replace(day=1), end.date())
        )
    logged_at = F.col("asctime")
    return (
        records.filter(
            (logged_at >= timestamp_literal(start))
            & (logged_at < timestamp_literal(end))
        )
        .filter(F.col("levelname").isin(*levels))
        .select(
            "log_id",
            "asctime",
            "levelname",
            "module",
            "lineno",
            _message_first_line().alias("headline"),
            (F.regexp_count("message", F.lit("\n")) + 1).alias("message_lines"),
        )
    )


def log_run_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily counts of completed and failed runs, with row totals and throughput."""
    message = F.col("message")

    def extract_metric(group_index: int, data_type: str) -> Column:
        return F.nullif(
            F.regexp_extract(message, RUN_SUMMARY_PATTERN, group_index), F.lit("")
        ).try_cast(data_type)

    is_summary = message.rlike(RUN_SUMMARY_PATTERN)
    return (
        log_records(open_tables(spark, source))
        .filter(message.startswith(RUN_COMPLETE) | (message == RUN_ABORTED))
        .select("asctime", "message")
        .distinct()
        .groupBy(F.col("asctime").cast("date").alias("run_date"))
        .agg(
            F.count_if(is_summary).alias("completed_runs"),
            F.count_if(~is_summary & (message != RUN_ABORTED)).alias(
                "broken_summaries"
            ),
            F.count_if(message == RUN_ABORTED).alias("failed_runs"),
            *(
                exact_total(extract_metric(group_index, "bigint")).alias(name)
                for group_index, name in enumerate(_SUMMARY_COUNTS, start=1)
            ),
            sum_or_zero(extract_metric(5, "decimal(30,18)")).alias("total_seconds"),
        )
        .withColumn("rows_per_second", safe_divide("total_rows", "total_seconds"))
    )


def log_error_bursts(
    spark: SparkSession, source: Source, gap_seconds: int = 300, min_errors: int = 3
) -> DataFrame:
    """Sessionize each module's errors into bursts with gaps of at most ``gap_seconds``.

    Errors in the same ``gap_seconds`` time bucket always belong to the same burst. They are
    pre-aggregated, so a module's window partition has one row per bucket regardless of volume.
    """
    errors = (
        log_records(open_tables(spark, source))
        .filter(F.col("levelno") >= logging.ERROR)
        .select(
            # Wrap the module in a struct to make the join key null-safe.
            F.struct("module").alias("origin"),
            period_index("asctime", gap_seconds).alias("slot"),
            "asctime",
            "message",
        )
    )
    time_bounds = [
        F.min("asctime").alias("started_at"),
        F.max("asctime").alias("ended_at"),
    ]
    module_window = Window.partitionBy("origin").orderBy("slot")
    gap = F.col("started_at") - F.lag("ended_at").over(module_window)
    bursts = (
        errors.groupBy("origin", "slot")
        .agg(*time_bounds)
        .withColumn("opens", gap > F.expr(f"INTERVAL {gap_seconds} SECONDS"))
        .select(
            "origin", "slot", F.count_if("opens").over(module_window).alias("burst")
        )
    )
    return (
        errors.distinct()
        .groupBy(
            "origin",
            "slot",
            F.regexp_replace(_message_first_line(), "[0-9]+", "#").alias("problem"),
        )
        .agg(*time_bounds, F.count("*").alias("error_count"))
        .join(bursts, ["origin", "slot"])
        .groupBy("origin", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("error_count").alias("error_count"),
            F.count_distinct("problem").alias("distinct_problems"),
        )
        .filter(F.col("error_count") >= min_errors)
        .select(
            "origin.module",
            "started_at",
            "ended_at",
            "error_count",
            "distinct_problems",
        )
    )


def _message_first_line() -> Column:
    return F.substring_index("message", "\n", 1)
