"""Export of the full warehouse as relational bulk-load files, with key and check constraints.

    <root>/exports/<number>/schema.sql, manifest.json, <table>/part-*.txt, withheld/part-*.json

Each export is written to a temporary directory and then renamed, so the highest-numbered export is
always complete. No database connection is made.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.measures import exact_total
from kerbside.functions.moments import utc_now
from kerbside.functions.text import literal, names_where
from kerbside.logs.routing import store_log_records
from kerbside.operators.sifting import get_rejected_records
from kerbside.plans.incremental import append_once
from kerbside.plans.ingest import route_rows
from kerbside.plans.transfer import PRIMARY_KEYS
from kerbside.session import run_concurrently
from kerbside.sources.database import quote_identifier
from kerbside.sources.load_files import read_load_files, write_load_files
from kerbside.sources.storage import Folder, Scratch
from kerbside.sources.tables import Dataset, literal_df, union_by_name
from kerbside.warehouse.lookups import with_lookup_names
from kerbside.warehouse.schema import CORE_TABLE_NAMES, LOOKUPS, ROLES, STAGING_TABLES
from kerbside.warehouse.setup import import_tables, init_warehouse
from kerbside.warehouse.store import Snapshot, Table

# In foreign key dependency order: referenced tables come first.
EXPORTED_TABLES = (*CORE_TABLE_NAMES, *(table.name for table in STAGING_TABLES))

_EVENT_TABLES = ("cancellations", "incomplete_rides")
_PRIMARY_KEYS = {
    **{lookup.name: lookup.id_column for lookup in LOOKUPS},
    **PRIMARY_KEYS,
    "stg_rejects": "reject_id",
    **dict.fromkeys(("error_log", "data_log"), "log_id"),
}
_NOT_NULL_COLUMNS = {
    **{lookup.name: [lookup.name_column] for lookup in LOOKUPS},
    "cancellations": ["cancelled_by"],
    "stg_rejects": ["source_name", "raw_record", "reject_reason"],
    **dict.fromkeys(("error_log", "data_log"), ["asctime", "levelname", "message"]),
}
_CANCELLED_BY_CHECK = "cancelled_by IN ('CUSTOMER', 'DRIVER')"
_SQL_TYPES = {"string": "TEXT", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP(6)"}
_QUARANTINE_SCHEMA = "table_name string, broken array<string>, record string"


def export_load_files(snapshot: Snapshot) -> str:
    """Write a new export of ``snapshot`` and return its path.

    Rows that violate a constraint are quarantined in ``withheld`` with a list of their violations.
    """
    spark = snapshot.spark
    exports_dir = Folder(snapshot.spark, f"{snapshot.root}/exports")
    export_id = (
        f"{max(map(int, filter(str.isdigit, exports_dir.names())), default=0) + 1:06d}"
    )
    temp_root = Folder(spark, f"{exports_dir.path}/_draft-{uuid.uuid4().hex}")
    temp_dir = Folder(spark, f"{temp_root.path}/{export_id}")
    with Scratch(spark, "export") as scratch:
        validated = _with_constraint_violations(snapshot, scratch)

        def export_table(name: str) -> dict:
            columns = snapshot.table(name).columns
            folder = Folder(spark, f"{temp_dir.path}/{name}")
            df = (
                validated[name].filter("size(broken) = 0")
                if name in validated
                else snapshot.read(name)
            )
            write_load_files(df.select(*columns), folder.path)
            return {
                "table": name,
                "columns": list(columns),
                "files": [
                    f"{name}/{file}"
                    for file in folder.names()
                    if file.startswith("part-")
                ],
                "row_count": df.count(),
            }

        manifest = run_concurrently(
            spark, [partial(export_table, name) for name in EXPORTED_TABLES]
        )
        union_by_name(
            df.filter("size(broken) > 0").selectExpr(
                f"{literal(name)} table_name",
                "broken",
                "to_json(struct(* EXCEPT (broken))) record",
            )
            for name, df in validated.items()
        ).write.json(f"{temp_dir.path}/withheld")
    temp_dir.publish_text(
        "schema.sql",
        "\n".join(_definition(snapshot.table(name)) for name in EXPORTED_TABLES),
    )
    temp_dir.publish_text("manifest.json", json.dumps(manifest, indent=2))
    temp_root.hand_over(export_id, exports_dir)
    return f"{exports_dir.path}/{export_id}"


def export_database_load_files(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load a warehouse from ``folder``, export it, and summarize the exported files per table."""
    dataset = Dataset(spark, folder)
    warehouse = import_tables(
        init_warehouse(spark, root),
        dataset,
        ("stg_rides", *CORE_TABLE_NAMES),
        copy=False,
    )
    rejects = get_rejected_records(dataset.read_for_parsing("raw_rides"))
    append_once(
        warehouse,
        "stg_rejects",
        dataset.path("raw_rides"),
        route_rows(rejects, utc_now()),
    )
    if not any(map(warehouse.current().position, ("error_log", "data_log"))):
        store_log_records(warehouse, dataset.read("log_records"))

    snapshot = warehouse.current()
    export_path = export_load_files(snapshot)
    dfs = [
        literal_df(spark, {"table_name": "string"}, zip(EXPORTED_TABLES)),
        spark.read.json(f"{export_path}/withheld", _QUARANTINE_SCHEMA).selectExpr(
            "table_name", "1 AS withheld"
        ),
    ]
    for name in EXPORTED_TABLES:
        exported = read_load_files(
            spark, f"{export_path}/{name}", snapshot.table(name).columns
        )
        value_cols = ["booking_value"] if "booking_value" in exported.columns else []
        dfs.append(
            exported.selectExpr(
                f"{literal(name)} AS table_name", "1 AS exported", *value_cols
            )
        )
    return (
        union_by_name(dfs)
        .groupBy("table_name")
        .agg(
            exact_total("withheld").alias("withheld_rows"),
            exact_total("exported").alias("exported_rows"),
            F.sum("booking_value").cast("double").alias("value_sum"),
        )
    )


def _with_constraint_violations(
    snapshot: Snapshot, scratch: Scratch
) -> dict[str, DataFrame]:
    """Return the bookings and event tables with each row's violated constraints in ``broken``."""
    validated = {}
    for name in ("bookings", *_EVENT_TABLES):
        roles = [role for role in ROLES if role.table == name]
        df = with_lookup_names(snapshot.read(name), snapshot, *roles)
        violation_conditions = {
            f"{role.id_column}_fkey": f"{role.id_column} IS NOT NULL AND {role.name_column} IS NULL"
            for role in roles
        }
        if name in _EVENT_TABLES:
            booking_validity = validated["bookings"].selectExpr(
                "booking_id", "size(broken) = 0 AS is_sound"
            )
            df = df.join(booking_validity, "booking_id", "left")
            violation_conditions["booking_id_fkey"] = "is_sound IS NOT TRUE"
        if name == "cancellations":
            violation_conditions["cancelled_by_check"] = (
                f"({_CANCELLED_BY_CHECK}) IS NOT TRUE"
            )
        violations_sql = names_where(
            (f"{name}_{suffix}", condition)
            for suffix, condition in violation_conditions.items()
        )
        columns = snapshot.table(name).columns
        validated[name] = scratch.materialize(
            df.selectExpr(*columns, f"{violations_sql} AS broken")
        )
    return validated


def _definition(table: Table) -> str:
    not_null_cols = {
        _PRIMARY_KEYS.get(table.name),
        *_NOT_NULL_COLUMNS.get(table.name, ()),
    }
    lines = [
        f"{quote_identifier(name)} {_SQL_TYPES.get(dtype, dtype.upper())}{' NOT NULL' * (name in not_null_cols)}"
        for name, dtype in table.columns.items()
    ]
    lines += [
        f"CONSTRAINT {table.name}_{name} {clause}"
        for name, clause in _constraints(table.name)
    ]
    return (
        f"CREATE TABLE {quote_identifier(table.name)} (\n    "
        + ",\n    ".join(lines)
        + "\n);\n"
    )


def _constraints(name: str) -> Iterator[tuple[str, str]]:
    if name in _PRIMARY_KEYS:
        yield "pkey", f"PRIMARY KEY ({_PRIMARY_KEYS[name]})"
    yield from (
        ("name_key", f"UNIQUE ({lookup.name_column})")
        for lookup in LOOKUPS
        if lookup.name == name
    )
    foreign_keys = [
        (role.id_column, role.lookup.name) for role in ROLES if role.table == name
    ]
    if name in _EVENT_TABLES:
        foreign_keys.append(("booking_id", "bookings"))
    for key, parent_table in foreign_keys:
        yield f"{key}_fkey", f"FOREIGN KEY ({key}) REFERENCES {parent_table} ({_PRIMARY_KEYS[parent_table]})"
    if name == "cancellations":
        yield "cancelled_by_check", f"CHECK ({_CANCELLED_BY_CHECK})"
