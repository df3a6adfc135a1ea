"""Create the warehouse tables and import existing data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.text import literal
from kerbside.session import run_concurrently
from kerbside.sources.tables import (
    INPUT_COLUMNS,
    Dataset,
    Tables,
    literal_df,
    union_by_name,
)
from kerbside.warehouse.lookups import HIGHEST_ID_IN_USE
from kerbside.warehouse.schema import (
    ALERT_OUTBOX,
    CORE_TABLE_NAMES,
    CORE_TABLES,
    INGEST_RUNS,
    OPEN_RUNS,
    ROLES,
    STAGING_TABLES,
)
from kerbside.warehouse.store import Snapshot, Transaction, Warehouse

# Bookmark key that records a table's last imported part.
_IMPORT_BOOKMARK = "adopted_up_to"
# Sequential ids never get this large, so placeholder ids at or above it need no reservation.
_MAX_RESERVED_ID = 1 << 62


def init_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Open a warehouse and create any missing tables. Idempotent."""
    warehouse = Warehouse(spark, root)
    with warehouse.transaction() as txn:
        txn.create(*STAGING_TABLES, *CORE_TABLES, INGEST_RUNS, OPEN_RUNS, ALERT_OUTBOX)
    return warehouse


def import_tables(
    warehouse: Warehouse,
    dataset: Dataset,
    names: Sequence[str] = CORE_TABLE_NAMES,
    copy: bool = True,
) -> Warehouse:
    """Import the dataset's rows, without validation, into the named tables that are still empty.

    With ``copy=False``, existing files are registered in place, at no cost regardless of their
    size. Later loads never write to them, but their owner must not move or delete them.
    """
    with warehouse.transaction() as txn:
        tables = map(txn.table, names)
        empty_tables = [
            t.name for t in tables if not t.parts and _IMPORT_BOOKMARK not in t.marks
        ]
        actions = [partial(_reserve_ids_in_use, txn, dataset, empty_tables)]
        for name in empty_tables:
            if copy or name not in INPUT_COLUMNS:
                actions.append(lambda name=name: txn.append(name, dataset.read(name)))
            else:
                txn.link(name, dataset.path(name))
        run_concurrently(warehouse.spark, actions)
        for name in filter(txn.position, empty_tables):
            txn.mark(name, _IMPORT_BOOKMARK, txn.position(name))
    return warehouse


def loaded_parts(snapshot: Snapshot, name: str) -> Sequence[str]:
    """Return the parts that loads have added to a table, excluding imported parts.

    Raises ``ValueError`` if a merge or compaction has mixed loaded and imported rows.
    """
    table = snapshot.table(name)
    last_imported = table.marks.get(_IMPORT_BOOKMARK)
    if last_imported and last_imported not in table.parts:
        raise ValueError(
            f"The adopted rows of {name} can no longer be told from the loaded ones"
        )
    return (
        table.parts[table.parts.index(last_imported) + 1 :]
        if last_imported
        else table.parts
    )


def row_counts(tables: Tables, names: Sequence[str]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each named table, including empty tables."""
    columns = {"table_name": "string", "row_count": "bigint"}
    row_marker_dfs = [
        tables.read(name).selectExpr(
            f"{literal(name)} AS table_name", "1L AS row_count"
        )
        for name in names
    ]
    zero_counts_df = literal_df(tables.spark, columns, ((name, 0) for name in names))
    return (
        union_by_name([zero_counts_df, *row_marker_dfs])
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("row_count"))
    )


def warehouse_setup(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Set up a warehouse from existing tables and return its staging and core row counts.

    The setup runs twice to simulate an application restart.
    """
    for _ in range(2):
        warehouse = import_tables(
            init_warehouse(spark, root),
            Dataset(spark, folder),
            ("stg_rides", *CORE_TABLE_NAMES),
        )
        root = warehouse.root
    names = [table.name for table in (*STAGING_TABLES, *CORE_TABLES)]
    layer = F.when(F.col("table_name").isin(*CORE_TABLE_NAMES), "core").otherwise(
        "staging"
    )
    counts_df = row_counts(warehouse.current(), names)
    return counts_df.select("table_name", layer.alias("layer"), "row_count")


def _reserve_ids_in_use(
    change: Transaction, dataset: Dataset, names: Sequence[str]
) -> None:
    """Reserve imported ids, which may be missing from the lookups, so new entries never reuse them."""
    max_id_dfs = []
    for name in names:
        max_id_exprs = ", ".join(
            f"({literal(role.lookup.name)} AS lookup,"
            f" max({role.id_column}) FILTER (WHERE {role.id_column} < {_MAX_RESERVED_ID}) AS id)"
            for role in ROLES
            if role.table == name
        )
        if max_id_exprs:
            max_id_dfs.append(
                dataset.read(name).selectExpr(f"inline(array({max_id_exprs}))")
            )
    for lookup, max_id in union_by_name(max_id_dfs).collect() if max_id_dfs else ():
        reserved_id = change.table(lookup).marks.get(HIGHEST_ID_IN_USE, 0)
        change.mark(lookup, HIGHEST_ID_IN_USE, max(reserved_id, max_id or 0))
