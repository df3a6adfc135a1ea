"""Validation rules for booking records, evaluated in a single projection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbside.fields import ABSENT_FIELDS, FIELDS_BY_NAME, FIELD_NAMES, REQUIRED_FIELDS
from kerbside.functions import text
from kerbside.operators.cleaning import (
    rename_headers_to_fields,
    numeric_column_name,
    parse_fields,
)


@dataclass(frozen=True)
class ValidationRule:
    """A record-level data quality check.

    ``broken`` is a SQL predicate over parsed records (see ``cleaning.parse_fields``) that is true
    on a violation; null counts as passing. Rules that differ only in their field share a ``name``
    and are counted together.
    """

    name: str
    message: str
    broken: str


def is_flag_set(flag: str) -> str:
    """Return a null-safe SQL predicate that is true only if the parsed flag equals 1."""
    return f"({numeric_column_name(flag)} <=> 1D)"


_COMPLETED = text.matches_trimmed("booking_status", "(?i:completed)")
_BY_CUSTOMER = is_flag_set("cancelled_rides_by_customer")
_BY_DRIVER = is_flag_set("cancelled_rides_by_driver")

# Violations are reported in this order. The messages are stored with every rejected record.
RULES = (
    *(
        ValidationRule("required", f"{field.header} is NULL", f"{field.name} IS NULL")
        for field in REQUIRED_FIELDS
    ),
    *(
        ValidationRule(
            "completed",
            f"{FIELDS_BY_NAME[name].header} required for completed rides",
            f"{numeric_column_name(name)} IS NULL AND {_COMPLETED}"
            f" AND NOT array_contains({ABSENT_FIELDS}, '{name}')",
        )
        for name in ("booking_value", "ride_distance")
    ),
    *(
        ValidationRule(
            "rating",
            f"{FIELDS_BY_NAME[name].header} outside allowed range 1.0-5.0",
            f"{numeric_column_name(name)} NOT BETWEEN 1D AND 5D",
        )
        for name in ("driver_ratings", "customer_rating")
    ),
    *(
        ValidationRule(
            "negative",
            f"{FIELDS_BY_NAME[name].header} cannot be negative",
            f"{numeric_column_name(name)} < 0D",
        )
        for name in ("booking_value", "ride_distance", "avg_vtat", "avg_ctat")
    ),
    ValidationRule(
        "both_cancelled",
        "Both customer and driver cancellation flags set",
        f"{_BY_CUSTOMER} AND {_BY_DRIVER}",
    ),
    ValidationRule(
        "customer_reason",
        "Customer cancellation reason provided but flag not set",
        f"reason_for_cancelling_by_customer IS NOT NULL AND NOT {_BY_CUSTOMER}",
    ),
    ValidationRule(
        "driver_reason",
        "Driver cancellation reason provided but flag not set",
        f"driver_cancellation_reason IS NOT NULL AND NOT {_BY_DRIVER}",
    ),
    ValidationRule(
        "cancelled_incomplete",
        "Ride cannot be both cancelled and incomplete",
        f"{is_flag_set('incomplete_rides')} AND ({_BY_CUSTOMER} OR {_BY_DRIVER})",
    ),
)


def violates_any(*rule_names: str, rules: Sequence[ValidationRule] = RULES) -> str:
    """Return a non-null SQL predicate for whether a parsed record violates any named rule."""
    condition = " OR ".join(
        f"({rule.broken})" for rule in rules if rule.name in rule_names
    )
    return f"(({condition}) IS TRUE)"


def require_columns(records: DataFrame) -> None:
    """Raise ``ValueError`` if a required column is missing, without reading any rows."""
    missing = [
        field.header for field in REQUIRED_FIELDS if field.name not in records.columns
    ]
    if missing:
        raise ValueError(f"Missing required columns: {missing}")


def validate_records(
    records: DataFrame, rules: Sequence[ValidationRule] = RULES
) -> DataFrame:
    """Parse ``records`` and add ``reject_reason``, listing all violations or null if valid."""
    records = rename_headers_to_fields(records)
    require_columns(records)
    if ABSENT_FIELDS not in records.columns:
        absent_fields = text.to_sql_literals(
            name for name in FIELD_NAMES if name not in records.columns
        )
        records = records.selectExpr(
            "*", f"CAST(array({absent_fields}) AS ARRAY<STRING>) AS {ABSENT_FIELDS}"
        )
    violations_sql = "".join(
        f", IF({rule.broken}, {text.literal(rule.message)}, NULL)" for rule in rules
    )
    reason_sql = f"concat_ws('; '{violations_sql})"
    return parse_fields(records).selectExpr(
        "*", f"IF({reason_sql} = '', NULL, {reason_sql}) AS reject_reason"
    )


def split_valid(
    records: DataFrame, rules: Sequence[ValidationRule] = RULES
) -> tuple[DataFrame, DataFrame]:
    """Split ``records`` into valid and rejected (with ``reject_reason``), without cleaning them."""
    validated = validate_records(records, rules).select(
        *rename_headers_to_fields(records).columns, "reject_reason"
    )
    valid = validated.filter("reject_reason IS NULL").drop("reject_reason")
    return valid, validated.filter("reject_reason IS NOT NULL")
