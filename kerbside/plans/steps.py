"""Run individual ingestion steps on the raw records to preview their output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.cleaning import clean
from kerbside.operators.dedup import keep_first, keep_last
from kerbside.operators.validation import validate_records
from kerbside.sources.tables import Dataset

RIDE_KEY = ("customer_id", "booking_date", "booking_time", "pickup_location")


def validate_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return a validity flag for each record, with any reject reasons listed in order."""
    validated_df = validate_records(
        Dataset(spark, folder).read_for_parsing("raw_rides")
    )
    return validated_df.selectExpr(
        "row_id", "reject_reason IS NULL AS is_valid", "reject_reason"
    )


def clean_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Cast and standardize all 21 fields of every record, including invalid records."""
    return clean(Dataset(spark, folder).read_for_parsing("raw_rides"), keep=["row_id"])


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record per booking across all files, with a count of dropped duplicates."""
    passthrough_cols = ["file_name", "booking_status", "booking_value"]
    cleaned_df = clean(
        Dataset(spark, folder).read("raw_rides"),
        ["booking_id"],
        keep=["row_id", *passthrough_cols],
    )
    deduped_df = keep_first(
        cleaned_df, ["booking_id"], ["row_id"], dropped_rows=F.count("*") - 1
    )
    return deduped_df.select("row_id", "booking_id", *passthrough_cols, "dropped_rows")


def dedup_composite_keep_latest(
    spark: SparkSession, folder: str, key_cols: Sequence[str] = RIDE_KEY
) -> DataFrame:
    """Return the latest record per composite key, deduplicating rides across booking ids."""
    raw_df = Dataset(spark, folder).read_for_parsing("raw_rides")
    per_booking_df = (
        clean(raw_df, [*key_cols, "booking_id"], keep=["row_id"])
        .groupBy(*key_cols, "booking_id")
        .agg(F.max("row_id").alias("row_id"), F.count("*").alias("rows"))
    )
    deduped_df = keep_last(
        per_booking_df,
        key_cols,
        ["row_id"],
        copies=F.sum("rows"),
        distinct_booking_ids=F.count("booking_id"),
    )
    return deduped_df.select(
        "row_id", *key_cols, "booking_id", "copies", "distinct_booking_ids"
    )
