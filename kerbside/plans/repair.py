"""Repair quarantined records and replay them through ingestion.

Repairs never fabricate data. They backfill a value from a staged version of the same booking,
resolve conflicting flags using the booking status, or null out an invalid optional measurement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.fields import (
    ABSENT_FIELDS,
    EVENT_FIELDS,
    FIELDS_BY_NAME,
    FIELD_NAMES,
    FIELDS,
    LINEAGE_COLUMNS,
    REQUIRED_NAMES,
)
from kerbside.functions.moments import timestamp_literal, utc_now
from kerbside.functions.text import literal, matches_trimmed, names_where
from kerbside.operators.cleaning import (
    cleaned_value_sql,
    numeric_column_name,
    parse_fields,
)
from kerbside.operators.dedup import keep_last, semi_join_on_key
from kerbside.operators.sifting import MALFORMED_REASON, validate_and_deduplicate
from kerbside.operators.skew import salted_join
from kerbside.operators.validation import (
    RULES,
    ValidationRule,
    violates_any,
    validate_records,
)
from kerbside.plans.ingest import route_rows, stage, filter_unstaged
from kerbside.session import run_concurrently
from kerbside.sources.storage import materialize
from kerbside.sources.tables import Dataset
from kerbside.warehouse.schema import arrival_order
from kerbside.warehouse.setup import import_tables, init_warehouse
from kerbside.warehouse.store import Table, Warehouse

RESOLVED_REJECTS = Table(
    "resolved_rejects",
    {"reject_id": "string", "repairs": "array<string>", "resolved_at": "timestamp_ntz"},
)


@dataclass(frozen=True)
class Repair:
    """Replacement string ``values``, by field, for records matching the ``applies`` condition.

    Both are SQL over parsed records, where ``staged`` is the booking's latest staged version.
    """

    name: str
    applies: str
    values: Mapping[str, str]


_PASSTHROUGH_COLUMNS = ("reject_id", *LINEAGE_COLUMNS, "original_reason")
_AMOUNT_FIELDS = ("booking_value", "ride_distance")
_BACKFILL_FIELDS = (
    *(name for name in REQUIRED_NAMES if name != "booking_id"),
    *_AMOUNT_FIELDS,
)

# Booking status pattern for each entry in ``EVENT_FIELDS``.
_EVENT_STATUSES = (
    "customer cancelled|cancelled by customer",
    "driver cancelled|cancelled by driver",
    "incomplete",
)

# Booking ids are sometimes reused, so guard against backfilling from a different ride.
_SAME_RIDE_CONDITION = " AND ".join(
    f"({cleaned_value_sql(FIELDS_BY_NAME[name])} = staged.{name}) IS NOT FALSE"
    for name in ("customer_id", "booking_date", "booking_time")
)


def _status_matches(pattern: str) -> str:
    return matches_trimmed("booking_status", f"(?i:{pattern})")


def _backfill_repair(name: str) -> Repair:
    needs_backfill = f"{name} IS NULL"
    if name in _AMOUNT_FIELDS:
        value = numeric_column_name(name)
        needs_backfill = (
            f"({value} < 0 OR {value} IS NULL AND {_status_matches('completed')})"
        )
    condition = f"{needs_backfill} AND staged.{name} IS NOT NULL AND is_same_ride"
    return Repair(
        f"{name}_from_staging", condition, {name: f"CAST(staged.{name} AS STRING)"}
    )


def _status_flags_repair() -> Repair:
    values = {}
    for (flag, reason), status_pattern in zip(
        EVENT_FIELDS, _EVENT_STATUSES, strict=True
    ):
        values[flag] = f"IF({_status_matches(status_pattern)}, '1', NULL)"
        values[reason] = f"IF({_status_matches(status_pattern)}, {reason}, NULL)"
    has_conflict = violates_any(
        "both_cancelled", "customer_reason", "driver_reason", "cancelled_incomplete"
    )
    has_known_status = _status_matches("|".join(["completed", *_EVENT_STATUSES]))
    return Repair("flags_from_status", f"{has_conflict} AND {has_known_status}", values)


REPAIRS = (
    *map(_backfill_repair, _BACKFILL_FIELDS),
    *(
        Repair(
            f"{name}_dropped",
            f"{numeric_column_name(name)} NOT BETWEEN 1 AND 5",
            {name: "NULL"},
        )
        for name in ("driver_ratings", "customer_rating")
    ),
    *(
        Repair(f"{name}_dropped", f"{numeric_column_name(name)} < 0", {name: "NULL"})
        for name in ("avg_vtat", "avg_ctat")
    ),
    _status_flags_repair(),
)


def apply_repairs(
    rejects_df: DataFrame, staging_df: DataFrame, repairs: Sequence[Repair] = REPAIRS
) -> DataFrame:
    """Apply all matching ``repairs`` to each rejected record and list their names in a column."""

    def repaired_field_sql(name: str) -> str:
        cases = "".join(
            f" WHEN array_contains(repairs, {literal(repair.name)}) THEN {repair.values[name]}"
            for repair in repairs
            if name in repair.values
        )
        return f"CASE{cases} ELSE {name} END AS {name}" if cases else name

    applied_repairs = names_where((repair.name, repair.applies) for repair in repairs)
    # If a completed ride has a null amount but was not rejected for it, its file lacked that column.
    absent_fields = names_where(
        (
            name,
            f"{name} IS NULL AND {_status_matches('completed')}"
            f" AND NOT contains(original_reason, {literal(FIELDS_BY_NAME[name].header)})",
        )
        for name in _AMOUNT_FIELDS
    )
    return (
        parse_fields(_with_staged_version(_parse_rejects(rejects_df), staging_df))
        .selectExpr("*", f"{_SAME_RIDE_CONDITION} AS is_same_ride")
        .selectExpr("*", f"{applied_repairs} AS repairs")
        .selectExpr(
            *_PASSTHROUGH_COLUMNS,
            "repairs",
            f"{absent_fields} AS {ABSENT_FIELDS}",
            *map(repaired_field_sql, FIELD_NAMES),
        )
    )


def replay_rejects(
    warehouse: Warehouse,
    repairs: Sequence[Repair] = REPAIRS,
    rules: Sequence[ValidationRule] = RULES,
) -> DataFrame:
    """Repair unresolved rejects, stage those that pass ``rules``, and return every outcome.

    The original rejects are retained for auditing. Those that were staged are recorded in
    ``resolved_rejects`` in the same commit, so later replays skip them.
    """
    now = utc_now()
    with warehouse.transaction() as txn:
        txn.create(RESOLVED_REJECTS)
        rejects_df = txn.read("stg_rejects").filter(
            F.col("reject_reason") != MALFORMED_REASON
        )
        unresolved_df = rejects_df.join(
            txn.read(RESOLVED_REJECTS.name), "reject_id", "left_anti"
        )
        repaired_df = apply_repairs(unresolved_df, txn.read("stg_rides"), repairs)
        validated_df = validate_records(repaired_df, rules).withColumnRenamed(
            "reject_reason", "remaining_reason"
        )
        attempts_df = materialize(
            validated_df.select(*repaired_df.columns, "remaining_reason"), "repairs"
        )
        resolved_df = attempts_df.filter("remaining_reason IS NULL")
        timestamped_df = resolved_df.withColumn("resolved_at", timestamp_literal(now))
        appends = [
            lambda: txn.append(
                "stg_rides",
                route_rows(validate_and_deduplicate(resolved_df, rules=rules), now),
            ),
            lambda: txn.append(RESOLVED_REJECTS.name, timestamped_df),
        ]
        run_concurrently(warehouse.spark, appends)
    return attempts_df.selectExpr(
        *LINEAGE_COLUMNS,
        "original_reason AS reject_reason",
        "repairs",
        "remaining_reason IS NULL AS resolved",
        "remaining_reason",
    )


def reject_repair_replay(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest the raw records on top of existing staging, then repair and replay the rejects."""
    dataset = Dataset(spark, folder)
    warehouse = import_tables(
        init_warehouse(spark, root), dataset, ["stg_rides"], copy=False
    )
    stage(warehouse, filter_unstaged(warehouse, dataset.read_for_parsing("raw_rides")))
    return replay_rejects(warehouse).drop("file_no", "line_no")


def _parse_rejects(rejects_df: DataFrame) -> DataFrame:
    return (
        rejects_df.withColumn("fields", F.from_json("raw_record", "map<string,string>"))
        .withColumnRenamed("reject_reason", "original_reason")
        .selectExpr(
            *_PASSTHROUGH_COLUMNS,
            *(f"fields[{literal(f.header)}] AS {f.name}" for f in FIELDS),
        )
    )


def _with_staged_version(records_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    keyed_df = records_df.selectExpr(
        "*", f"{cleaned_value_sql(FIELDS_BY_NAME['booking_id'])} AS booking_key"
    )
    arrival_cols = arrival_order(staging_df)
    versions_df = staging_df.selectExpr(
        "booking_id AS booking_key",
        f"struct({', '.join(_BACKFILL_FIELDS)}) AS staged",
        *arrival_cols,
    )
    latest_df = semi_join_on_key(
        keep_last(versions_df, ["booking_key"], arrival_cols), keyed_df, "booking_key"
    )
    return salted_join(
        keyed_df,
        latest_df.drop(*arrival_cols),
        ["booking_key"],
        spread_by=["reject_id"],
    )
