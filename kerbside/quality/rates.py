"""Reject, duplicate and late-arrival rates for the raw records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.fields import FIELDS_BY_NAME
from kerbside.functions.measures import (
    exact_total,
    percent,
    safe_divide,
    share_of_total,
)
from kerbside.functions.text import literal
from kerbside.operators.cleaning import clean, cleaned_value_sql
from kerbside.operators.validation import (
    RULES,
    ValidationRule,
    violates_any,
    validate_records,
)
from kerbside.sources.tables import Dataset, union_by_name

# Inclusive upper bound of each delay bucket, in days. Longer delays fall into "31+".
DELAY_BUCKETS = {"future": -1, "0-1": 1, "2-3": 3, "4-7": 7, "8-30": 30}

_MONTH = "trunc(date(received_at), 'month')"


def reject_rule_rates(
    spark: SparkSession, folder: str, rules: Sequence[ValidationRule] = RULES
) -> DataFrame:
    """Count the records that fail each rule per month, and those that fail only that rule."""
    rule_bits = {
        name: 1 << bit
        for bit, name in enumerate(dict.fromkeys(rule.name for rule in rules))
    }
    violation_mask = " + ".join(
        f"IF({violates_any(name, rules=rules)}, {bit}L, 0)"
        for name, bit in rule_bits.items()
    )
    rule_structs = ", ".join(
        f"({literal(name)} rule_name, {bit}L bit)" for name, bit in rule_bits.items()
    )
    return (
        validate_records(Dataset(spark, folder).read_for_parsing("raw_rides"), rules)
        .groupBy(
            F.expr(_MONTH).alias("month_start"), F.expr(violation_mask).alias("broken")
        )
        .agg(F.count("*").alias("rows"))
        .selectExpr("*", f"inline(array({rule_structs}))")
        .groupBy("month_start", "rule_name")
        .agg(
            F.expr("sum(rows) AS total_rows"),
            F.expr("sum(IF(broken & bit != 0, rows, 0)) AS failed_rows"),
            F.expr("sum(IF(broken = bit, rows, 0)) AS only_fault_rows"),
        )
        .withColumn("failed_percent", percent("failed_rows", "total_rows"))
    )


def daily_quality_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily reject and duplicate rates, alerting above twice the prior 7-day reject rate."""
    dataset = Dataset(spark, folder)
    date_expr = "date(received_at) AS received_date"
    outcomes_df = rejects_and_first_records(
        validation_results(dataset.read_for_parsing("raw_rides")), ["file_name"]
    )
    baseline_window = Window.orderBy(F.unix_date("received_date")).rangeBetween(-7, -1)
    baseline_rejected = F.sum("rejected_rows").over(baseline_window).cast("decimal(18)")
    baseline_total = F.sum("total_rows").over(baseline_window).cast("decimal(18)")
    exceeds_threshold = F.col(
        "rejected_rows"
    ) * baseline_total > 2 * baseline_rejected * F.col("total_rows")
    return (
        union_by_name(
            [
                outcomes_df,
                dataset.read("raw_rides").selectExpr(date_expr, "1 AS total_rows"),
            ]
        )
        .groupBy("received_date")
        .agg(
            *(
                exact_total(name).alias(name)
                for name in ("total_rows", "rejected_rows", "loaded_rows")
            )
        )
        .withColumn(
            "duplicate_rows", F.expr("total_rows - rejected_rows - loaded_rows")
        )
        .drop("loaded_rows")
        .withColumns(
            {
                "reject_rate": safe_divide("rejected_rows", "total_rows"),
                "duplicate_rate": safe_divide("duplicate_rows", "total_rows"),
                "baseline_rate": safe_divide(baseline_rejected, baseline_total),
                "alert": exceeds_threshold.eqNullSafe(True),
            }
        )
    )


def validation_results(raw_df: DataFrame) -> DataFrame:
    """Return each record's lineage, received date, reject flag and, if valid, cleaned booking id."""
    return validate_records(raw_df).selectExpr(
        "row_id",
        "file_name",
        "date(received_at) AS received_date",
        "reject_reason IS NOT NULL AS is_rejected",
        f"IF(reject_reason IS NULL, {cleaned_value_sql(FIELDS_BY_NAME['booking_id'])}, NULL) AS booking_id",
    )


def rejects_and_first_records(
    results_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``validation_results`` into daily reject counts and each booking's first record."""
    return (
        results_df.withColumn(
            "rejected_on", F.when(F.col("is_rejected"), F.col("received_date"))
        )
        .groupBy("booking_id", *group_cols, "rejected_on")
        .agg(
            F.min_by("received_date", "row_id").alias("received_date"),
            F.count_if("is_rejected").alias("rejected_rows"),
        )
        .selectExpr(
            "booking_id",
            "received_date",
            "rejected_rows",
            "int(rejected_on IS NULL) loaded_rows",
        )
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly distribution of days between booking date and first arrival."""
    raw_df = Dataset(spark, folder).read("raw_rides")
    bucket_cases = " ".join(
        f"WHEN delay <= {max_days} THEN '{name}'"
        for name, max_days in DELAY_BUCKETS.items()
    )
    return (
        clean(raw_df, ["booking_id", "booking_date"], keep=["row_id", "received_at"])
        .filter("booking_id IS NOT NULL")
        .groupBy("booking_id")
        .agg(
            F.expr(f"min_by({_MONTH}, row_id) AS month_start"),
            F.expr(
                "min_by(datediff(date(received_at), booking_date), row_id) AS delay"
            ),
        )
        .groupBy(
            "month_start",
            F.expr(
                f"CASE WHEN delay IS NULL THEN 'unknown' {bucket_cases} ELSE '31+' END delay_class"
            ),
        )
        .agg(
            F.count("*").alias("booking_count"), F.max("delay").alias("max_delay_days")
        )
        .withColumn("share_percent", share_of_total("booking_count", "month_start"))
        .select(
            "month_start",
            "delay_class",
            "booking_count",
            "share_percent",
            "max_delay_days",
        )
    )
