"""Parquet table storage with atomic multi-table transactions.

Plain Parquet has no transactions, so every write goes to a new directory and becomes visible only
once a small, versioned commit file lists it. Readers see each load atomically, a failed job leaves
nothing visible, and no file is ever overwritten or deleted.

    <root>/loads/load=<id>/table=<name>/[month=<first day>/]part-*.parquet
    <root>/_commits/<version>.json

Each commit stores a delta against the version obtained by clearing its lowest set bit. Any version
can therefore be rebuilt from a few files, and each directory appears in only a few commits.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.text import to_sql_literals
from kerbside.session import default_settings
from kerbside.sources.storage import Folder, scratch_folder
from kerbside.sources.tables import (
    Columns,
    Dataset,
    Tables,
    conform_to_schema,
    to_ddl,
    empty_df,
    union_by_name,
)

logger = logging.getLogger(__name__)

# The column that ``Transaction.append_routed`` uses to route each row to its target table.
TARGET_TABLE_COLUMN = "table"

_COMMITS_DIR = "_commits"
_LOAD_PATH_PREFIX = "loads/load="
_MONTH, _FILE = "month", "__file"
# Opening a file per day has a fixed cost regardless of size, so avoid coalescing small partitions.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
# A local filesystem rename can overwrite its target, so serialize commits within an application.
_COMMIT_LOCK = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Another job modified a table that this transaction used. It is safe to retry."""


@dataclass(frozen=True)
class Table:
    """A table's definition and, once stored, its data directories and job bookmarks.

    Each load is partitioned by the ``divided_by`` column, or by the month of the date in the
    ``month_of`` column.
    """

    name: str
    columns: Columns
    divided_by: str | None = None
    month_of: str | None = None
    parts: Sequence[str] = field(default_factory=list)
    marks: Mapping[str, str | int] = field(default_factory=dict)


_EMPTY_TABLE = Table("", {})


class Snapshot:
    """The tables of a warehouse as of a specific version."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, tables: Mapping[str, Table]
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = dict(tables)

    def table(self, name: str) -> Table:
        """Return a table's metadata."""
        if name not in self.tables:
            raise KeyError(f"The warehouse at {self.root} has no table {name}")
        return self.tables[name]

    def read(self, name: str, after: str | None = None) -> DataFrame:
        """Read a table, or only the rows added since the ``position`` passed as ``after``."""
        table = self.table(name)
        start = table.parts.index(after) + 1 if after in table.parts else 0
        return self.read_parts(name, table.parts[start:])

    def read_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        """Read the given parts (data directories) of a table."""
        table = self.table(name)
        if not parts:
            return empty_df(self.spark, table.columns)
        return self._scan(table, parts).selectExpr(
            *(f"`{name}`" for name in table.columns)
        )

    def read_months(
        self, name: str, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        """Read a table, pruning month partitions before ``start_date`` and after ``end_date``."""
        table = self.table(name)
        if not (table.month_of and table.parts and (start_date or end_date)):
            return self.read(name)
        partition_filter = F.col(_MONTH).between(
            (start_date or date.min).replace(day=1), end_date or date.max
        )
        return (
            self._scan(table, table.parts)
            .filter(partition_filter)
            .select(*table.columns)
        )

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def position(self, name: str) -> str | None:
        """Return a table's last part, for use as the offset of a later incremental read."""
        parts = self.table(name).parts
        return parts[-1] if parts else None

    def _scan(self, table: Table, parts: Sequence[str], *extra_exprs: str) -> DataFrame:
        """Scan the given parts, adding the month partition column, if any, and ``extra_exprs``."""
        scans = []
        if managed_paths := [
            f"{self.root}/{part}"
            for part in parts
            if part.startswith(_LOAD_PATH_PREFIX)
        ]:
            columns = (
                {**table.columns, _MONTH: "date"} if table.month_of else table.columns
            )
            reader = self.spark.read.schema(to_ddl(columns)).option(
                "basePath", f"{self.root}/loads"
            )
            scans.append(reader.parquet(*managed_paths))
        if external_paths := [
            part for part in parts if not part.startswith(_LOAD_PATH_PREFIX)
        ]:
            scan = self.spark.read.schema(to_ddl(table.columns)).parquet(
                *external_paths
            )
            month_column = {_MONTH: _partition_month(table)} if table.month_of else {}
            scans.append(scan.withColumns(month_column))
        return union_by_name(
            scan.selectExpr("*", *extra_exprs) if extra_exprs else scan
            for scan in scans
        )


class Transaction(Snapshot):
    """Uncommitted changes, visible only to reads made through this transaction."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, base.version, base.tables)
        self.base = base
        self.used: set[str] = set()

    def table(self, name: str) -> Table:
        self.used.add(name)
        return super().table(name)

    def added(self, name: str) -> DataFrame:
        """Return the rows that this transaction has appended to a table."""
        return self.read(
            name, self.base.position(name) if name in self.base.tables else None
        )

    def create(self, *tables: Table) -> None:
        """Create the tables if they do not exist. Existing tables keep their definition and rows."""
        for table in tables:
            if table.name not in self.tables:
                self.used.add(table.name)
                self.tables[table.name] = table

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows, dropping columns not in the table schema and filling missing ones with null."""
        table = self.table(name)
        if not set(rows.columns) & set(table.columns):
            logger.warning("Nothing written: the rows share no column with %s", name)
            return
        part = self._write_part(table, rows)
        if not self.read_parts(name, [part]).isEmpty():
            self.link(name, part)

    def append_routed(self, names: Sequence[str], rows: DataFrame) -> None:
        """Append each row to the table named in its ``TARGET_TABLE_COLUMN``, in a single pass."""
        tables = [self.table(name) for name in names]
        (partition_column,) = {table.divided_by for table in tables}
        columns = {
            name: dtype for table in tables for name, dtype in table.columns.items()
        }
        input_columns = set(rows.columns)
        select_exprs = [
            f"IF(`{TARGET_TABLE_COLUMN}` IN ({to_sql_literals(t.name for t in tables if name in t.columns)}),"
            f" CAST(`{name}` AS {dtype}), NULL) AS `{name}`"
            for name, dtype in columns.items()
            if name in input_columns
        ]
        load_path = _new_load_path()
        output_dir = Folder(self.spark, f"{self.root}/{load_path}")
        _write(
            rows.selectExpr(f"`{TARGET_TABLE_COLUMN}`", *select_exprs),
            output_dir.path,
            [TARGET_TABLE_COLUMN],
            partition_column,
        )
        for name in names:
            if output_dir.contains(f"{TARGET_TABLE_COLUMN}={name}"):
                self.link(name, f"{load_path}/{TARGET_TABLE_COLUMN}={name}")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``, which may be derived from the table itself."""
        self._update(name, parts=[self._write_part(self.table(name), rows)])

    def clear(self, name: str) -> None:
        """Truncate a table."""
        self._update(name, parts=[])

    def remove(
        self, name: str, keys_df: DataFrame, among: Sequence[str] | None = None
    ) -> DataFrame:
        """Delete and return the rows matching ``keys_df``, from all parts or only those in ``among``.

        Only directories with matching rows are rewritten, and they move to the end of the table.
        If the keys include the table's ``month_of`` column, other month partitions are pruned.
        """
        table = self.table(name)
        among = table.parts if among is None else among
        if not among:
            return empty_df(self.spark, table.columns)
        candidates_df = self._scan(table, among, f"_metadata.file_path AS {_FILE}")
        if table.month_of in keys_df.columns:
            months = keys_df.select(_partition_month(table)).distinct().collect()
            candidates_df = candidates_df.filter(
                F.col(_MONTH).isin([month for (month,) in months])
            )
        directory = F.regexp_extract(_FILE, f".*/({_LOAD_PATH_PREFIX}.*)/", 1)
        matched_dirs = (
            candidates_df.join(keys_df, keys_df.columns, "left_semi")
            .select(directory)
            .distinct()
            .collect()
        )
        affected_dirs = {directory for (directory,) in matched_dirs if directory}
        if len(affected_dirs) < len(matched_dirs):
            affected_dirs |= {
                part for part in among if not part.startswith(_LOAD_PATH_PREFIX)
            }

        expanded_parts, parts_to_expand = [], {
            directory.rpartition("/")[0] for directory in affected_dirs
        }
        for part in table.parts:
            names = (
                Folder(self.spark, f"{self.root}/{part}").names()
                if part in parts_to_expand
                else []
            )
            expanded_parts += [f"{part}/{name}" for name in names if "=" in name] or [
                part
            ]
        affected_df = self.read_parts(name, sorted(affected_dirs))
        self._update(
            name, parts=[part for part in expanded_parts if part not in affected_dirs]
        )
        if affected_dirs:
            self.append(name, affected_df.join(keys_df, keys_df.columns, "left_anti"))
        return affected_df.join(keys_df, keys_df.columns, "left_semi")

    def save(self, name: str, rows: DataFrame, divided_by: str | None = None) -> None:
        """Create or replace a derived table, using the schema of ``rows``."""
        self.create(Table(name, {}))
        self._update(name, columns=dict(rows.dtypes), divided_by=divided_by)
        self.replace(name, rows)

    def link(self, name: str, path: str) -> None:
        """Register Parquet files with a table in place. They must never be modified afterwards."""
        self._update(name, parts=[*self.table(name).parts, path])

    def redefine(self, name: str, columns: Columns) -> None:
        """Change a table's schema for future reads and writes without rewriting its files."""
        self._update(name, columns=columns)

    def mark(self, name: str, key: str, value: str | int) -> None:
        """Set a bookmark on a table. It is committed atomically with the data."""
        self._update(name, marks={**self.table(name).marks, key: value})

    def _write_part(self, table: Table, rows: DataFrame) -> str:
        part = f"{_new_load_path()}/{TARGET_TABLE_COLUMN}={table.name}"
        rows = conform_to_schema(rows, table.columns)
        partition_column = table.divided_by
        if table.month_of:
            rows = rows.withColumn(_MONTH, _partition_month(table))
            partition_column = _MONTH
        _write(rows, f"{self.root}/{part}", [], partition_column)
        return part

    def _update(self, name: str, **changes) -> None:
        self.tables[name] = replace(self.table(name), **changes)


class Warehouse:
    """A set of tables under a root directory that is accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, or a new one in the session's shared scratch space."""
        self.spark = spark
        self.root = str(root or scratch_folder(spark, "warehouse")).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/{_COMMITS_DIR}")
        self._latest: Snapshot | None = None

    def current(self) -> Snapshot:
        """Return the latest committed snapshot."""
        if self._latest is None:
            versions = [
                int(name[:-5])
                for name in self._commits.names()
                if name.endswith(".json")
            ]
            self._latest = self.at(max(versions, default=0))
        latest = self._latest
        while self._commits.contains(_commit_name(latest.version + 1)):
            latest = self.at(latest.version + 1)
        self._latest = latest
        return latest

    def at(self, version: int) -> Snapshot:
        """Return the snapshot as of ``version``. Version 0 has no tables."""
        if not version:
            return Snapshot(self.spark, self.root, 0, {})
        tables = self.at(version & (version - 1)).tables
        for entry in json.loads(self._commits.read_text(_commit_name(version))):
            base_table = tables.get(entry["name"], _EMPTY_TABLE)
            entry["parts"][:0] = base_table.parts[: entry.pop("kept_parts", 0)]
            tables[entry["name"]] = Table(
                **entry | {"marks": {**base_table.marks, **entry["marks"]}}
            )
        return Snapshot(self.spark, self.root, version, tables)

    def read(self, name: str) -> DataFrame:
        """Read the committed rows of a table."""
        return self.current().read(name)

    def save(
        self, name: str, rows: DataFrame, divided_by: str | None = None
    ) -> DataFrame:
        """Create or replace a derived table and read it back."""
        with self.transaction() as txn:
            txn.save(name, rows, divided_by)
        return txn.read(name)

    def compact(self, name: str) -> None:
        """Rewrite a table as a single load to speed up file listing after many small loads."""
        with self.transaction() as txn:
            txn.replace(name, txn.read(name))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error."""
        txn = Transaction(self.current())
        yield txn
        if txn.tables != txn.base.tables:
            with _COMMIT_LOCK:
                self._commit(txn)

    def _commit(self, txn: Transaction) -> None:
        while True:
            latest = self.current()
            for name in txn.used:
                if latest.tables.get(name) != txn.base.tables.get(name):
                    raise ConcurrentModificationError(
                        f"{name} was changed by another job"
                    )
            txn_tables = {
                name: table for name, table in txn.tables.items() if name in txn.used
            }
            new_snapshot = Snapshot(
                self.spark,
                self.root,
                latest.version + 1,
                {**latest.tables, **txn_tables},
            )
            delta_base = self.at(new_snapshot.version & latest.version).tables
            entries = [
                _build_commit_entry(delta_base.get(name, _EMPTY_TABLE), table)
                for name, table in new_snapshot.tables.items()
                if table != delta_base.get(name)
            ]
            try:
                self._commits.publish_text(
                    _commit_name(new_snapshot.version), json.dumps(entries)
                )
                self._latest = new_snapshot
                return
            except FileExistsError:
                continue


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a table provider for a warehouse or a directory of ``<name>.parquet`` tables.

    A warehouse is pinned to its current version, so a query reads a consistent snapshot.
    """
    if isinstance(source, Warehouse):
        return source.current()
    if hasattr(source, "read"):
        return source
    if Folder(spark, str(source)).contains(_COMMITS_DIR):
        return Warehouse(spark, source).current()
    return Dataset(spark, source)


def _write(
    rows: DataFrame, path: str, partition_columns: list[str], divided_by: str | None
) -> None:
    settings = {}
    if divided_by:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        partition_columns = [*partition_columns, divided_by]
        settings = _SMALL_PARTITION_SETTINGS
        rows = rows.hint("rebalance", *partition_columns)
    with default_settings(rows.sparkSession, settings):
        rows.write.parquet(path, partitionBy=partition_columns)


def _partition_month(table: Table) -> Column:
    return F.trunc(F.col(table.month_of).cast("date"), "month")


def _build_commit_entry(base_table: Table, table: Table) -> dict:
    """Build a table's commit entry: its definition plus any new or changed parts and bookmarks."""
    prefix_length = len(commonprefix([list(base_table.parts), list(table.parts)]))
    changed_bookmarks = {
        key: value
        for key, value in table.marks.items()
        if base_table.marks.get(key) != value
    }
    return asdict(
        replace(table, parts=table.parts[prefix_length:], marks=changed_bookmarks)
    ) | {"kept_parts": prefix_length}


def _new_load_path() -> str:
    return f"{_LOAD_PATH_PREFIX}L{uuid.uuid4().hex}"


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"
