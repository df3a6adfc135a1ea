"""Config-driven loading of flat sources, so that a new source needs no new code."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.fields import Field, FieldKind
from kerbside.functions.text import literal, names_where, null_if_missing
from kerbside.operators.cleaning import (
    rename_headers_to_fields,
    cleaned_value_sql,
    parse_fields,
)
from kerbside.operators.dedup import mark_first
from kerbside.sources.tables import Dataset, union_by_name
from kerbside.warehouse.store import TARGET_TABLE_COLUMN, Table, Warehouse

OUTCOMES = ("loaded", "rejected", "duplicate")

BOOKING_AMOUNTS = {
    "name": "booking_amounts",
    "columns": [
        {"name": "booking_id", "type": "id", "nullable": False},
        {"name": "booking_date", "type": "date", "nullable": False},
        {"name": "booking_value", "type": "number", "fill": 0.0},
        {"name": "ride_distance", "type": "number"},
    ],
    "duplicate_key": ["booking_id"],
}


@dataclass(frozen=True)
class ColumnRule:
    """Parsing rule for one column. ``fill`` replaces missing values, never unparseable ones."""

    field: Field
    nullable: bool = True
    fill: Any = None


@dataclass(frozen=True)
class SourceRules:
    """The column rules and deduplication key of a source."""

    name: str
    columns: tuple[ColumnRule, ...]
    duplicate_key: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        column_names = [rule.field.name for rule in self.columns]
        for name in (self.name, *column_names):
            if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
                raise ValueError(
                    f"{name!r} is not a lower-case name of letters, digits and _"
                )
        undeclared = [name for name in self.duplicate_key if name not in column_names]
        if undeclared:
            raise ValueError(f"The duplicate key uses undeclared columns: {undeclared}")

    @classmethod
    def of(cls, config: Mapping[str, Any]) -> SourceRules:
        """Build rules from a mapping shaped like ``BOOKING_AMOUNTS``, e.g. parsed JSON or YAML."""
        columns = tuple(
            ColumnRule(
                Field(
                    column["name"],
                    column.get("header", column["name"]),
                    FieldKind(column["type"]),
                ),
                column.get("nullable", True),
                column.get("fill"),
            )
            for column in config["columns"]
        )
        return cls(config["name"], columns, tuple(config.get("duplicate_key", ())))


def apply_rules(
    records: DataFrame, rules: SourceRules, order: str = "row_id"
) -> DataFrame:
    """Return every record with its ``outcome``, validation ``faults`` and cleaned values."""
    fields = [rule.field for rule in rules.columns]
    records = rename_headers_to_fields(records, fields)
    missing_headers = [
        rule.field.header
        for rule in rules.columns
        if not rule.nullable
        and rule.fill is None
        and rule.field.name not in records.columns
    ]
    if missing_headers:
        raise ValueError(f"Missing required columns: {missing_headers}")

    fill_exprs, checks = {}, []
    for rule in rules.columns:
        name = rule.field.name
        if rule.fill is not None:
            value_sql = (
                null_if_missing(f"CAST({name} AS STRING)")
                if name in records.columns
                else "NULL"
            )
            fill_exprs[name] = F.expr(
                f"coalesce({value_sql}, {literal(str(rule.fill))})"
            )
        if not rule.nullable:
            checks.append((f"{name}:null", f"{name}__missing"))
        checks.append((f"{name}:type", f"{name} IS NULL AND NOT {name}__missing"))

    validated = (
        parse_fields(records.withColumns(fill_exprs), fields)
        .selectExpr(
            order,
            *(f"{field.name} IS NULL AS {field.name}__missing" for field in fields),
            *(f"{cleaned_value_sql(field)} AS {field.name}" for field in fields),
        )
        .selectExpr(
            order, f"{names_where(checks)} AS faults", *(field.name for field in fields)
        )
        .selectExpr("*", "size(faults) > 0 AS __rejected", "true AS __first")
    )
    if rules.duplicate_key:
        validated = mark_first(
            validated, [*rules.duplicate_key, "__rejected"], [order], "__first"
        )
    return validated.selectExpr(
        order,
        "CASE WHEN __rejected THEN 'rejected' WHEN __first THEN 'loaded' ELSE 'duplicate' END"
        " AS outcome",
        "faults",
        *(field.name for field in fields),
    )


def load_source(
    warehouse: Warehouse, records: DataFrame, rules: SourceRules, order: str = "row_id"
) -> DataFrame:
    """Append each record to the table ``<source>_<outcome>`` and return the appended rows."""
    validated = apply_rules(records, rules, order)
    table_names = [f"{rules.name}_{outcome}" for outcome in OUTCOMES]
    with warehouse.transaction() as txn:
        txn.create(*(Table(name, dict(validated.dtypes)) for name in table_names))
        target_table = F.concat(F.lit(f"{rules.name}_"), "outcome")
        txn.append_routed(
            table_names, validated.withColumn(TARGET_TABLE_COLUMN, target_table)
        )
    return union_by_name(txn.added(name) for name in table_names)


def declared_rules_load(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    config: Mapping[str, Any] = BOOKING_AMOUNTS,
) -> DataFrame:
    """Load the raw records using the rules in ``config`` instead of the built-in booking rules."""
    records = Dataset(spark, folder).read("raw_rides")
    return load_source(Warehouse(spark, root), records, SourceRules.of(config))
