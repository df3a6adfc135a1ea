"""Jobs that ingest and inspect delivered CSV and JSON Lines files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.fields import FIELD_NAMES, FIELDS, MALFORMED_LINE, REQUIRED_FIELDS
from kerbside.functions.moments import timestamp_literal, utc_now
from kerbside.functions.text import to_sql_literals, null_if_missing
from kerbside.operators.sifting import cleaned_or_rejected
from kerbside.operators.validation import RULES, ValidationRule
from kerbside.plans.ingest import (
    FINISHED,
    finalize_runs,
    ingest_records,
    record_failure,
    recorded_files,
    stage,
)
from kerbside.session import limit_codegen_method_size
from kerbside.sources.archive import restore_deliveries
from kerbside.sources.files import Delivery, exclude_recorded, find_deliveries
from kerbside.sources.formats import (
    IS_CSV,
    IS_DATA_LINE,
    IS_JSON,
    inspect_files,
    extract_headers,
    to_records,
    split_csv,
    split_json,
)
from kerbside.sources.reading import (
    DeliveredLines,
    with_line_numbers,
    read_lines,
    reading_space,
)
from kerbside.sources.storage import Scratch, materialize
from kerbside.sources.tables import (
    Dataset,
    conform_to_schema,
    literal_df,
    union_by_name,
)
from kerbside.warehouse.schema import RUN_COUNTS
from kerbside.warehouse.setup import init_warehouse
from kerbside.warehouse.store import TARGET_TABLE_COLUMN, Table, Warehouse

COMBINED_RECORDS = Table(
    "combined_records",
    {
        "line_id": "bigint",
        "file_name": "string",
        **dict.fromkeys(FIELD_NAMES, "string"),
    },
)
MALFORMED_LINES = Table(
    "malformed_lines",
    {"file_name": "string", "line_no": "bigint", MALFORMED_LINE: "string"},
)


def ingest_files(
    warehouse: Warehouse,
    paths: Sequence[str],
    rules: Sequence[ValidationRule] = RULES,
    skip_refused: bool = False,
    skip_finished: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Load files, folders or globs into the staging and core tables and return the run log rows.

    If a booking appears in several files, the file listed first takes precedence. An invalid file
    raises ``ValueError`` before anything is loaded, or with ``skip_refused`` is only recorded in
    the run log. ``skip_finished`` skips previously loaded paths; otherwise they are staged again,
    which leaves the core tables unchanged. With ``line_breaks``, a quoted CSV field may span lines,
    and ``line_no`` counts records.
    """
    deliveries = find_deliveries(warehouse.spark, paths)
    if skip_finished:
        deliveries = exclude_recorded(deliveries, recorded_files(warehouse))
    return ingest_deliveries(warehouse, deliveries, rules, skip_refused, line_breaks)


def ingest_deliveries(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    rules: Sequence[ValidationRule] = RULES,
    skip_refused: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Ingest deliveries that have already been discovered. See ``ingest_files``."""
    started_at = utc_now()
    if deliveries:
        with reading_space(warehouse.spark) as scratch:
            _stage_files(
                warehouse, deliveries, scratch, rules, skip_refused, line_breaks
            )
    return finalize_runs(warehouse, started_at)


def ingest_scan(
    warehouse: Warehouse, scan: DataFrame, rules: Sequence[ValidationRule] = RULES
) -> DataFrame:
    """Ingest a Spark file scan, such as a Parquet read, skipping previously loaded files."""
    with reading_space(warehouse.spark) as scratch:
        return ingest_records(warehouse, with_line_numbers(scan, scratch), rules)


def ingest_and_trace(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    rules: Sequence[ValidationRule] = RULES,
    line_breaks: bool = False,
) -> DataFrame:
    """Ingest like ``ingest_deliveries``, but return every record, cleaned, with its ``outcome``.

    The outcome is ``loaded`` or ``rejected`` for records that were written, else ``duplicate``.
    Loaded records are read back from staging, so only the others are parsed a second time.
    """
    before = warehouse.current()
    lineage_keys = ["file_name", "line_no"]
    with reading_space(warehouse.spark) as scratch:
        lines = _stage_files(warehouse, deliveries, scratch, rules, True, line_breaks)
        finalize_runs(warehouse)
        after = warehouse.current()
        loaded, rejected = (
            after.read(name, before.position(name)).withColumn(
                "outcome", F.lit(outcome)
            )
            for name, outcome in (("stg_rides", "loaded"), ("stg_rejects", "rejected"))
        )
        not_loaded = cleaned_or_rejected(lines.without(loaded).records(), rules)
        not_loaded = not_loaded.join(
            rejected.select(*lineage_keys, "outcome"), lineage_keys, "left"
        )
        not_loaded = materialize(not_loaded.fillna({"outcome": "duplicate"}), "traced")
    return union_by_name(
        [not_loaded, conform_to_schema(loaded, dict(not_loaded.dtypes))]
    )


def ingest_csv_files(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Restore and ingest the archived CSV files and return per-run metrics."""
    return _ingest_archive(spark, folder, root, f"NOT {IS_JSON}")


def ingest_json_files(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Restore and ingest the archived JSON Lines files and return per-run metrics."""
    return _ingest_archive(spark, folder, root, f"NOT {IS_CSV}")


def file_admission_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each delivered file can be ingested, with the error if it cannot."""
    files = inspect_files(
        extract_headers(Dataset(spark, folder).read("ride_file_lines"))
    )
    return files.selectExpr(
        "file_name", "extension", "error IS NULL AS accepted", "error", "data_lines"
    )


def combine_ride_files(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the records of all accepted files to one table as unvalidated strings.

    Malformed lines are routed to a separate table in the same pass.
    """
    lines = Dataset(spark, folder).read("ride_file_lines")
    records_table = COMBINED_RECORDS.name
    malformed_table = MALFORMED_LINES.name
    limit_codegen_method_size(spark)
    with Scratch(spark, "files") as scratch, Warehouse(
        spark, root
    ).transaction() as txn:
        data_lines = lines.filter(IS_DATA_LINE)
        parsed = union_by_name(
            [
                split_csv(data_lines.filter(IS_CSV)),
                split_json(data_lines.filter(IS_JSON)),
            ]
        )
        files = scratch.materialize(inspect_files(extract_headers(lines)))
        records = to_records(parsed, files).selectExpr(
            "line_id",
            *MALFORMED_LINES.columns,
            *(f"{null_if_missing(name)} AS {name}" for name in FIELD_NAMES),
            f"IF({MALFORMED_LINE} IS NULL, '{records_table}', '{malformed_table}') AS `{TARGET_TABLE_COLUMN}`",
        )
        txn.create(COMBINED_RECORDS, MALFORMED_LINES)
        txn.append_routed([records_table, malformed_table], records)
    return txn.added(records_table)


def file_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's missing, differently cased and unexpected headers."""
    lines = Dataset(spark, folder).read("ride_file_lines")
    expected = f"array({to_sql_literals(field.header for field in FIELDS)})"
    expected_lower = (
        f"array({to_sql_literals(field.header.lower() for field in FIELDS)})"
    )
    required = to_sql_literals(field.header for field in REQUIRED_FIELDS)
    # Build one row per file and header (actual or expected), flagging if any line has that field.
    return (
        extract_headers(lines.filter(f"{IS_CSV} OR {IS_JSON}"))
        .selectExpr("file_name", "coalesce(headers, array()) AS headers")
        .distinct()
        .selectExpr(
            "file_name",
            f"array_intersect({expected_lower}, transform(headers, header -> lower(header))) AS found",
            f"array_union(headers, {expected}) AS headers",
        )
        .selectExpr("file_name", "found", "explode(headers) AS header")
        .groupBy("file_name", "header")
        .agg(F.expr("bool_or(array_contains(found, lower(header))) AS is_found"))
        .selectExpr(
            "file_name",
            "header",
            f"CASE WHEN NOT array_contains({expected}, header)"
            " THEN IF(is_found, 'respelled', 'unknown') WHEN NOT is_found THEN 'absent' END drift",
        )
        .filter("drift IS NOT NULL")
        .selectExpr("*", f"header IN ({required}) AS blocking")
    )


def _stage_files(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    scratch: Scratch,
    rules: Sequence[ValidationRule],
    skip_refused: bool,
    line_breaks: bool,
) -> DeliveredLines:
    """Read and stage the deliveries, and return their lines."""
    spark, started_at = warehouse.spark, utc_now()
    try:
        lines = read_lines(spark, deliveries, scratch, line_breaks)
        records, files = lines.records(), lines.files
    except Exception as error:
        runs = literal_df(
            spark, {"file_name": "string"}, ([delivery.name] for delivery in deliveries)
        )
        runs = runs.withColumn("started_at", timestamp_literal(started_at))
        record_failure(warehouse, "ingest_runs", runs, error)
        raise
    refused_file = None if skip_refused else files.filter("error IS NOT NULL").first()
    if refused_file:
        raise ValueError(f"{refused_file.error} ({refused_file.file_name})")
    stage(
        warehouse,
        records,
        files.select("file_name", "error"),
        rules,
        started_at=started_at,
    )
    return lines


def _ingest_archive(
    spark: SparkSession, folder: str, root: str | None, chosen: str
) -> DataFrame:
    lines = Dataset(spark, folder).read("ride_file_lines").filter(chosen)
    with Scratch(spark, "restored") as scratch:
        runs = ingest_deliveries(
            init_warehouse(spark, root), restore_deliveries(lines, scratch.new_path())
        )
    return runs.filter(F.col("outcome") == FINISHED).selectExpr(
        "file_name", *RUN_COUNTS, "CAST(loaded_value AS DOUBLE)"
    )
