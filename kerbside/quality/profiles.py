"""Profile the raw records: column statistics and conflicts between duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.fields import FIELD_NAMES, FIELDS, Field, FieldKind
from kerbside.functions.measures import exact_total
from kerbside.functions.text import to_sql_literals, names_where
from kerbside.operators.cleaning import (
    clean,
    cleaned_value_sql,
    numeric_column_name,
    parse_fields,
)
from kerbside.sources.storage import materialize
from kerbside.sources.tables import Dataset, literal_df, union_by_name

COMPARED_COLUMNS = (
    "booking_date",
    "booking_time",
    "customer_id",
    "booking_status",
    "vehicle_type",
    "booking_value",
    "ride_distance",
)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count each field's missing and unparseable values, and its distinct raw and cleaned values.

    Raw values are aggregated first, so each distinct value is cleaned only once.
    """

    def is_kind_sql(kind: FieldKind) -> str:
        positions = (
            str(position) for position, field in enumerate(FIELDS) if field.kind is kind
        )
        return f"place IN ({', '.join(positions)})"

    cleaning_cases = " ".join(
        f"WHEN {is_kind_sql(kind)} THEN string({cleaned_value_sql(Field('text', 'text', kind))})"
        for kind in dict.fromkeys(field.kind for field in FIELDS)
    )
    raw_counts_df = (
        Dataset(spark, folder)
        .read("raw_rides")
        .selectExpr(f"posexplode(array({', '.join(FIELD_NAMES)})) AS (place, text)")
        .groupBy("place", "text")
        .agg(F.count("*").alias("rows"))
    )
    is_unparseable = f"IF({is_kind_sql(FieldKind.FLAG)}, {numeric_column_name('text')} IS NULL, value IS NULL)"
    metrics = {
        "total_rows": "sum(rows)",
        "missing_rows": "sum(IF(text IS NULL, rows, 0))",
        "unreadable_rows": f"sum(IF(text IS NOT NULL AND {is_unparseable}, rows, 0))",
        "raw_distinct": "count(text)",
    }
    value_stats_df = (
        parse_fields(raw_counts_df, [Field("text", "text", FieldKind.NUMBER)])
        .selectExpr("*", f"CASE {cleaning_cases} END AS value")
        .groupBy("place", "value")
        .agg(
            *(F.expr(expr).alias(name) for name, expr in metrics.items()),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    return (
        union_by_name(
            [
                value_stats_df,
                literal_df(spark, {"place": "int"}, zip(range(len(FIELDS)))),
            ]
        )
        .groupBy("place")
        .agg(
            *(exact_total(name).alias(name) for name in metrics),
            F.count("value").alias("clean_distinct"),
            F.max("max_length").alias("max_length"),
        )
        .selectExpr(
            f"array({to_sql_literals(FIELD_NAMES)})[place] AS column_name",
            "* EXCEPT (place)",
        )
    )


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings with duplicate records and the fields on which those records conflict.

    Duplicates are detected from the id column alone, and only those records are cleaned. No
    self-join is needed: a field conflicts if its min and max differ, or if it has both null and
    non-null values.
    """
    raw_df = Dataset(spark, folder).read("raw_rides")
    ids_df = clean(raw_df, ["booking_id"]).filter("booking_id != ''")
    duplicate_ids_df = ids_df.groupBy("booking_id").count().filter("count > 1")
    conflicts = names_where(
        (name, f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))")
        for name in COMPARED_COLUMNS
    )
    lineage_cols = ["row_id", "file_name"]
    return (
        clean(raw_df, ["booking_id"], keep=[*lineage_cols, *COMPARED_COLUMNS])
        .join(materialize(duplicate_ids_df, "repeated-ids"), "booking_id", "left_semi")
        .transform(clean, COMPARED_COLUMNS, keep=["booking_id", *lineage_cols])
        .groupBy("booking_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.expr(conflicts).alias("conflicting_fields"),
        )
    )
