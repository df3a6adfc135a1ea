"""Audit queries for constraints that a database would enforce but Parquet files do not."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.fields import EVENT_FIELDS
from kerbside.functions.measures import exact_total
from kerbside.functions.text import literal, names_where
from kerbside.operators.dedup import keep_first
from kerbside.operators.skew import salted_join
from kerbside.sources.tables import Tables, literal_df, union_by_name
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import LOOKUPS, ROLES, arrival_order
from kerbside.warehouse.store import Source, Warehouse, open_tables

# Core column limits in a relational database: code points for text, absolute values for amounts.
TEXT_LIMITS = {
    "booking_id": 20,
    "customer_id": 20,
    "payment_method": 20,
    "vehicle_type": 30,
    "pickup_location": 50,
    "drop_location": 50,
    "booking_status": 100,
    "reason_for_cancelling_by_customer": 100,
    "driver_cancellation_reason": 100,
    "incomplete_rides_reason": 100,
}
AMOUNT_LIMITS = {
    "avg_vtat": 9999.99,
    "avg_ctat": 9999.99,
    "ride_distance": 9999.99,
    "booking_value": 99999999.99,
}

_BOOKING_KEYED_TABLES = ("bookings", "cancellations", "incomplete_rides")


def core_constraint_audit(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Count violations of each foreign key and check constraint, and save every violation."""
    core = open_tables(spark, source)
    violation_dfs, count_dfs = [], []
    for table in _BOOKING_KEYED_TABLES:
        joined_df, checks = _build_constraint_checks(core, table)
        failed_checks = names_where(
            (name, condition) for name, (_, condition) in checks.items()
        )
        violation_dfs.append(
            joined_df.selectExpr(
                "booking_id", f"explode({failed_checks}) AS check_name"
            )
        )
        count_structs = ", ".join(
            f"({literal(name)} AS check_name, count({column}) AS checked_rows)"
            for name, (column, _) in checks.items()
        )
        count_dfs.append(core.read(table).selectExpr(f"inline(array({count_structs}))"))
    saved_df = Warehouse(spark, root).save(
        "constraint_violations", union_by_name(violation_dfs)
    )
    return _summarize_checks(
        union_by_name([*count_dfs, saved_df.withColumn("violations", F.lit(1))])
    )


def core_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null or duplicate values in each key column and lookup name column."""
    core = open_tables(spark, source)
    keys = [
        *((lookup.name, lookup.id_column) for lookup in LOOKUPS),
        *((lookup.name, lookup.name_column) for lookup in LOOKUPS),
        ("customers", "customer_id"),
        *((table, "booking_id") for table in _BOOKING_KEYED_TABLES),
    ]
    values_df = union_by_name(
        core.read(table).selectExpr(
            f"'{table}.{column}' check_name", f"string({column}) value"
        )
        for table, column in keys
    )
    value_counts_df = values_df.groupBy("check_name", "value").agg(
        F.expr("count(*) AS checked_rows"),
        F.expr("count(*) - least(count(value), 1) AS violations"),
    )
    check_names_df = literal_df(
        spark, {"check_name": "string"}, ([".".join(key)] for key in keys)
    )
    return _summarize_checks(union_by_name([value_counts_df, check_names_df]))


def staging_width_audit(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Count staged values that exceed each relational column limit, and save the affected rows."""
    staged_df = open_tables(spark, source).read("stg_rides")
    limits = {**TEXT_LIMITS, **AMOUNT_LIMITS}
    size_exprs = {
        name: f"length({name})" if name in TEXT_LIMITS else f"abs({name})"
        for name in limits
    }
    exceeds_limit = {
        name: f"{size_exprs[name]} > {limit}" for name, limit in limits.items()
    }
    oversized_df = staged_df.filter(" OR ".join(exceeds_limit.values())).selectExpr(
        "*", f"{names_where(exceeds_limit.items())} AS columns_at_fault"
    )
    saved_df = Warehouse(spark, root).save("oversized_rows", oversized_df)
    max_size_structs = ", ".join(
        f"('{name}' column_name, double({limit}) size_limit, double(max({size_exprs[name]})) largest)"
        for name, limit in limits.items()
    )
    dfs = [
        staged_df.selectExpr(f"inline(array({max_size_structs}))"),
        saved_df.selectExpr(
            "explode(columns_at_fault) column_name", "booking_id", "true is_over"
        ),
    ]
    return (
        union_by_name(dfs)
        .groupBy("column_name")
        .agg(
            F.max("size_limit").alias("size_limit"),
            F.count("is_over").alias("rows_over"),
            F.count_distinct("booking_id").alias("bookings_over"),
            F.max("largest").alias("largest"),
        )
    )


def stage_core_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count staged rows by expected transfer outcome per load date, including any data loss."""
    tables = open_tables(spark, source)
    staged_df = tables.read("stg_rides")
    arrival_cols = arrival_order(staged_df)
    missing_reason = " OR ".join(
        f"{flag} = 1 AND {reason} IS NULL" for flag, reason in EVENT_FIELDS
    )
    staged_counts_df = staged_df.groupBy(
        "booking_id",
        F.col("ingestion_ts").cast("date").alias("load_date"),
        "booking_value",
    ).agg(
        F.count("*").alias("rows"), F.expr(f"count_if({missing_reason}) AS unexplained")
    )

    versions_df = staged_df.select("booking_id", "booking_value", *arrival_cols)
    earliest_df = keep_first(versions_df, ["booking_id"], arrival_cols)
    existing_df = tables.read("bookings").selectExpr(
        "booking_id", "booking_value AS stored", "true AS in_core"
    )
    retained_df = earliest_df.join(existing_df, "booking_id", "left").selectExpr(
        "booking_id",
        "in_core",
        "date(ingestion_ts) AS first_date",
        "IF(in_core, stored, booking_value) AS kept_value",
    )
    metrics = {
        "staged_rows": "rows",
        "no_id_rows": "IF(booking_id IS NULL, rows, 0)",
        "in_core_rows": "IF(in_core, rows, 0)",
        "new_rows": "inserted",
        "repeat_rows": "IF(booking_id IS NULL OR in_core, 0, rows - inserted)",
        "lost_corrections": "IF(booking_id IS NULL OR booking_value <=> kept_value, 0, rows)",
        "events_without_reason": "unexplained",
    }
    has_inserted_row = (
        "in_core IS NULL AND load_date = first_date AND booking_value <=> kept_value"
    )
    return (
        salted_join(
            staged_counts_df,
            retained_df,
            ["booking_id"],
            spread_by=["load_date", "booking_value"],
        )
        .selectExpr("*", f"IF({has_inserted_row}, 1, 0) AS inserted")
        .groupBy("load_date")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()))
    )


def _build_constraint_checks(
    core: Tables, table: str
) -> tuple[DataFrame, Mapping[str, tuple[str, str]]]:
    """Return the table joined to its references, and each check's column and violation condition."""
    roles = [role for role in ROLES if role.table == table]
    joined_df = with_lookup_names(core.read(table), core, *roles)
    checks = {
        f"{table}.{role.id_column}": (
            role.id_column,
            f"{role.id_column} IS NOT NULL AND {role.name_column} IS NULL",
        )
        for role in roles
    }

    def with_exists_flag(other_table: str) -> DataFrame:
        ids_df = core.read(other_table).selectExpr(
            "booking_id", f"true AS in_{other_table}"
        )
        return joined_df.join(ids_df, "booking_id", "left")

    if table != "bookings":
        joined_df = with_exists_flag("bookings")
        checks[f"{table}.booking_id"] = ("booking_id", "in_bookings IS NULL")
    if table == "cancellations":
        joined_df = with_exists_flag("incomplete_rides")
        invalid_cancelled_by = "(cancelled_by IN ('CUSTOMER', 'DRIVER')) IS NOT TRUE"
        checks["cancellations.cancelled_by"] = ("*", invalid_cancelled_by)
        checks["cancelled_and_incomplete"] = ("*", "in_incomplete_rides")
    return joined_df, checks


def _summarize_checks(counts_df: DataFrame) -> DataFrame:
    return (
        counts_df.groupBy("check_name")
        .agg(
            *(exact_total(name).alias(name) for name in ("checked_rows", "violations"))
        )
        .selectExpr("*", "violations = 0 AS passed")
    )
