"""Validation, cleaning and deduplication of raw records in a single scan and shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.fields import FIELDS, MALFORMED_LINE, LINEAGE_COLUMNS
from kerbside.functions.text import literal
from kerbside.operators.cleaning import staged_value_sql
from kerbside.operators.dedup import keep_first
from kerbside.operators.validation import RULES, ValidationRule, validate_records

# Reject reason for lines that could not be split into fields.
MALFORMED_REASON = "Malformed line"


def assess(records: DataFrame, rules: Sequence[ValidationRule] = RULES) -> DataFrame:
    """Validate ``records`` and add ``raw_record``, the original text of each reject as JSON."""
    map_entries = ", ".join(
        f"{literal(field.header)}, {field.name}" for field in FIELDS
    )
    record_sql = f"map({map_entries}, 'reject_reason', reject_reason)"
    validated = validate_records(records, rules)
    if MALFORMED_LINE in records.columns:
        is_well_formed = f"{MALFORMED_LINE} IS NULL"
        reason = F.expr(
            f"IF({is_well_formed}, reject_reason, {literal(MALFORMED_REASON)})"
        )
        validated = validated.withColumn("reject_reason", reason)
        line_sql = f"map('line_text', {MALFORMED_LINE}, 'reject_reason', reject_reason)"
        record_sql = f"IF({is_well_formed}, {record_sql}, {line_sql})"
    return validated.selectExpr(
        "*", f"IF(reject_reason IS NULL, NULL, to_json({record_sql})) raw_record"
    )


def get_rejected_records(
    records: DataFrame, rules: Sequence[ValidationRule] = RULES
) -> DataFrame:
    """Return the lineage columns, ``reject_reason`` and ``raw_record`` of rejected records."""
    # A plain filter would be pushed down below the parsing step and repeat it for every rule.
    rejects_sql = (
        "inline(IF(raw_record IS NULL, NULL, array((reject_reason, raw_record))))"
    )
    return assess(records, rules).selectExpr(*get_lineage_columns(records), rejects_sql)


def cleaned_or_rejected(
    records: DataFrame, rules: Sequence[ValidationRule] = RULES
) -> DataFrame:
    """Return each record's lineage and staged fields, plus a reject's reason and ``raw_record``."""
    field_exprs = (f"{staged_value_sql(field)} AS {field.name}" for field in FIELDS)
    validated = assess(records, rules)
    return validated.selectExpr(
        *get_lineage_columns(records), *field_exprs, "reject_reason", "raw_record"
    )


def validate_and_deduplicate(
    records: DataFrame,
    scope_cols: Sequence[str] = ("file_name",),
    rules: Sequence[ValidationRule] = RULES,
) -> DataFrame:
    """Return all rejected records and the first valid record for each booking, cleaned.

    Records are duplicates only if they also match on ``scope_cols``; ``copies`` holds the number of
    occurrences. Each reject is grouped separately, so it never displaces a later valid record.
    """
    order_cols = [
        column for column in get_lineage_columns(records) if column not in scope_cols
    ]
    validated = cleaned_or_rejected(records, rules).selectExpr(
        "*",
        *(
            f"IF(reject_reason IS NULL, NULL, {name}) AS apart_{name}"
            for name in order_cols
        ),
    )
    reject_keys = [f"apart_{column}" for column in order_cols]
    deduplicated = keep_first(
        validated,
        ["booking_id", *scope_cols, *reject_keys],
        order_cols,
        copies=F.count("*"),
    )
    return deduplicated.drop(*reject_keys)


def get_lineage_columns(records: DataFrame) -> list[str]:
    """Return the columns of ``records`` that uniquely identify each record and its source."""
    columns = records.columns
    if "row_id" not in columns and "line_no" not in columns:
        raise ValueError(
            "Records need a row_id or a line_no that gives their order of arrival"
        )
    return [column for column in LINEAGE_COLUMNS if column in columns]
