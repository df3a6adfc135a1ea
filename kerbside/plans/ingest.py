"""Load records into staging, quarantine rejects and maintain the run log (``ingest_runs``).

Each delivered file is one run. Many runs are loaded by one Spark job and committed together. A
run stays open until its rows are in the core tables, and only then is logged as finished.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.fields import FIELDS_BY_NAME, FIELDS, FieldKind
from kerbside.functions.measures import exact_total
from kerbside.functions.moments import timestamp_literal, utc_now
from kerbside.functions.text import literal
from kerbside.operators.sifting import (
    MALFORMED_REASON,
    get_lineage_columns,
    get_rejected_records,
    validate_and_deduplicate,
)
from kerbside.operators.validation import RULES, ValidationRule
from kerbside.plans.transfer import transfer
from kerbside.sources.tables import Dataset, union_by_name
from kerbside.warehouse.events import with_events
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import BOOKING_ROLES, RUN_COUNTS
from kerbside.warehouse.setup import init_warehouse
from kerbside.warehouse.store import TARGET_TABLE_COLUMN, Transaction, Warehouse

logger = logging.getLogger(__name__)

# Source name stored with every rejected booking record.
SOURCE_NAME = "ride_bookings"

# Run outcomes.
STAGED = "staged"
FINISHED = "finished"
FAILED = "failed"
REFUSED = "refused"


@dataclass(frozen=True)
class Summary:
    """Row counts aggregated over one or more runs."""

    total_rows: int
    malformed_rows: int
    rejected_rows: int
    duplicate_rows: int
    loaded_rows: int

    @classmethod
    def of(cls, runs: DataFrame) -> Summary:
        """Aggregate run log rows into a summary."""
        return cls(*runs.agg(*map(exact_total, RUN_COUNTS)).first())

    def log_line(self, seconds: float) -> str:
        """Format the summary as the log line that ``log_run_history`` parses for statistics."""
        return (
            f"Run complete | rows: {self.total_rows} | loaded: {self.loaded_rows}"
            f" | rejected: {self.rejected_rows + self.malformed_rows}"
            f" | duplicates: {self.duplicate_rows} | seconds: {seconds:.2f}"
        )


def stage(
    warehouse: Warehouse,
    records: DataFrame,
    files: DataFrame | None = None,
    rules: Sequence[ValidationRule] = RULES,
    before_commit: Callable[[Transaction], None] | None = None,
    started_at: datetime | None = None,
) -> DataFrame:
    """Load ``records`` into staging and return their open runs.

    Staged rows, rejects and open runs are committed atomically. On error none are committed,
    the runs are recorded as failed, and the error is re-raised.

    ``files`` lists the deliveries to log even if they have no records; refused ones carry an
    ``error``. The ``before_commit`` hook can read the written rows and abort the load by raising.
    ``started_at`` is the start time of runs that began before this call.
    """
    loaded_at = utc_now()
    routed = route_rows(validate_and_deduplicate(records, rules=rules), loaded_at)
    start_ts = timestamp_literal(started_at or loaded_at)
    try:
        with warehouse.transaction() as txn:
            txn.append_routed(["stg_rides", "stg_rejects"], routed)
            if before_commit:
                before_commit(txn)
            txn.append(
                "open_runs", _count_runs(txn, files).withColumn("started_at", start_ts)
            )
    except Exception as error:
        file_names = (
            (records if files is None else files).select("file_name").distinct()
        )
        record_failure(
            warehouse,
            "ingest_runs",
            file_names.withColumn("started_at", start_ts),
            error,
        )
        raise
    return txn.added("open_runs")


def finalize_runs(warehouse: Warehouse, since: datetime = datetime.min) -> DataFrame:
    """Transfer staged rows, log all open runs, and return those started at or after ``since``.

    If the transfer fails, the staged runs are logged as failed and the error is re-raised. They
    also stay open, so that the next call finishes them without restaging.
    """
    try:
        with warehouse.transaction() as txn:
            transfer(warehouse)
            if txn.position("open_runs"):
                runs = txn.read("open_runs").replace(STAGED, FINISHED, "outcome")
                txn.append("ingest_runs", with_elapsed_seconds(runs))
                txn.clear("open_runs")
    except Exception as error:
        runs = warehouse.read("open_runs").filter(F.col("outcome") == STAGED)
        record_failure(warehouse, "ingest_runs", runs, error)
        raise
    return txn.added("ingest_runs").filter(
        F.col("started_at") >= timestamp_literal(since)
    )


def with_elapsed_seconds(runs: DataFrame) -> DataFrame:
    """Add a ``seconds`` column with the time elapsed since each run's ``started_at``."""
    elapsed = timestamp_literal(utc_now()) - F.col("started_at")
    return runs.withColumn("seconds", elapsed.cast("decimal(18,6)"))


def record_failure(
    warehouse: Warehouse, log_table: str, runs: DataFrame, error: Exception
) -> None:
    """Record ``runs`` as failed in ``log_table``.

    Write failures are logged rather than raised, so they do not mask the original ``error``.
    """
    failure_columns = {
        "outcome": F.lit(FAILED),
        "error": F.lit(f"{type(error).__name__}: {error}"),
    }
    try:
        with warehouse.transaction() as txn:
            txn.append(
                log_table, with_elapsed_seconds(runs.withColumns(failure_columns))
            )
    except Exception:
        logger.exception("The failed runs could not be entered in %s", log_table)


def route_rows(
    df: DataFrame, loaded_at: datetime, source_name: str = SOURCE_NAME
) -> DataFrame:
    """Add the target table, reject id, source name and ingestion timestamp to validated rows.

    The reject id hashes the load time and lineage columns, so it is stable across task retries.
    """
    loaded_at_sql = literal(loaded_at.isoformat())
    hash_input_sql = (
        f"concat_ws('|', {loaded_at_sql}, {', '.join(get_lineage_columns(df))})"
    )
    return df.selectExpr(
        "*",
        f"IF(reject_reason IS NULL, 'stg_rides', 'stg_rejects') AS `{TARGET_TABLE_COLUMN}`",
        f"IF(reject_reason IS NULL, NULL, md5({hash_input_sql})) AS reject_id",
        f"{literal(source_name)} AS source_name",
        f"TIMESTAMP_NTZ {loaded_at_sql} AS ingestion_ts",
    )


def recorded_files(
    warehouse: Warehouse, outcomes: Sequence[str] = (STAGED, FINISHED)
) -> DataFrame:
    """Return the ``file_name`` of runs with one of ``outcomes``; by default, all loaded files."""
    snapshot = warehouse.current()
    runs = union_by_name([snapshot.read("ingest_runs"), snapshot.read("open_runs")])
    return runs.filter(F.col("outcome").isin(*outcomes)).select("file_name")


def filter_unstaged(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Return the rows whose ``file_name`` has not been staged yet."""
    return df.join(recorded_files(warehouse), "file_name", "left_anti")


def ingest_records(
    warehouse: Warehouse, records: DataFrame, rules: Sequence[ValidationRule] = RULES
) -> DataFrame:
    """Stage and transfer the records of files not yet loaded, and return their run log rows."""
    started_at = utc_now()
    stage(
        warehouse,
        filter_unstaged(warehouse, records),
        rules=rules,
        started_at=started_at,
    )
    return finalize_runs(warehouse, started_at)


def ingest_rides_to_staging(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Validate, clean, deduplicate and stage the raw records, and return the staging table."""
    warehouse = init_warehouse(spark, root)
    stage(
        warehouse,
        filter_unstaged(
            warehouse, Dataset(spark, folder).read_for_parsing("raw_rides")
        ),
    )
    field_exprs = [
        f"CAST({f.name} AS INT)" if f.kind is FieldKind.FLAG else f.name for f in FIELDS
    ]
    return warehouse.read("stg_rides").selectExpr("row_id", "file_name", *field_exprs)


def ingest_rides_to_core(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the raw records into all core tables and return each booking with its events."""
    warehouse = init_warehouse(spark, root)
    ingest_records(warehouse, Dataset(spark, folder).read_for_parsing("raw_rides"))
    core = warehouse.current()
    return with_lookup_names(
        with_events(core.read("bookings"), core), core, *BOOKING_ROLES
    ).selectExpr(
        "booking_id",
        "booking_date",
        "customer_id",
        *(role.name_column for role in BOOKING_ROLES),
        "booking_value",
        "cancelled_by",
        "is_incomplete",
    )


def quarantine_rejects(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine rejected records in full and return them with details parsed from the raw JSON."""
    rejects = get_rejected_records(Dataset(spark, folder).read_for_parsing("raw_rides"))
    with init_warehouse(spark, root).transaction() as txn:
        txn.append("stg_rejects", route_rows(rejects, utc_now()))
    return (
        txn.added("stg_rejects")
        .withColumn("fields", F.from_json("raw_record", "map<string,string>"))
        .selectExpr(
            "row_id",
            "source_name",
            "reject_reason",
            "raw_record",
            f"fields[{literal(FIELDS_BY_NAME['booking_id'].header)}] AS raw_booking_id",
            f"fields[{literal(FIELDS_BY_NAME['pickup_location'].header)}] AS raw_pickup",
            "size(map_filter(fields, (key, text) -> key != 'reject_reason' AND text IS NOT NULL))"
            " AS filled_fields",
        )
    )


def _count_runs(txn: Transaction, files: DataFrame | None) -> DataFrame:
    """Compute per-run metrics from the written rows, so task retries are not double-counted."""
    written = [
        txn.added("stg_rides").selectExpr("file_name", "copies", "booking_value"),
        txn.added("stg_rejects").selectExpr(
            "file_name", f"reject_reason = {literal(MALFORMED_REASON)} AS malformed"
        ),
    ]
    agg_exprs = (
        "coalesce(sum(copies), 0) + count(malformed) AS total_rows",
        "count_if(malformed) AS malformed_rows",
        "count_if(NOT malformed) AS rejected_rows",
        "coalesce(sum(copies), 0) - count(copies) AS duplicate_rows",
        "count(copies) AS loaded_rows",
        "coalesce(sum(booking_value), 0) AS loaded_value",
    )
    # Add error messages only after counting: aggregating a string makes Spark sort all rows.
    runs = union_by_name(written).groupBy("file_name").agg(*map(F.expr, agg_exprs))
    totals = [exact_total(name).alias(name) for name in runs.columns[1:]]
    runs = runs.selectExpr("*", "CAST(NULL AS STRING) AS error")
    if files is not None:
        runs = union_by_name([runs, files])
    outcome = F.expr(f"IF(max(error) IS NULL, '{STAGED}', '{REFUSED}') AS outcome")
    return runs.groupBy("file_name").agg(
        F.max("error").alias("error"), outcome, *totals
    )
