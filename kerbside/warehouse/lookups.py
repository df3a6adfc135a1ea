"""Map between lookup ids and names, and assign surrogate keys to new names.

These joins use no broadcast hints. Spark broadcasts a lookup whose files are below the session's
threshold; a larger one is shuffled, and adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.text import literal
from kerbside.sources.tables import Tables, union_by_name
from kerbside.warehouse.schema import LOOKUPS, STATUS, Lookup, LookupRole
from kerbside.warehouse.store import TARGET_TABLE_COLUMN, Transaction

COMPLETED = "Completed"

# Bookmark holding the highest id referenced by imported rows, whether or not it is in the lookup.
HIGHEST_ID_IN_USE = "highest_id_in_use"

# New ids come from this many interleaved sequences, to avoid assigning them all in a single task.
_NUM_ID_SEQUENCES = 256


def with_lookup_names(
    df: DataFrame, tables: Tables, *roles: LookupRole, how: str = "left"
) -> DataFrame:
    """Add each role's name column. ``how="inner"`` drops rows whose id is null or unmatched."""
    for role in roles:
        df = df.join(_read_lookup(tables, role), role.id_column, how)
    return df


def with_lookup_ids(df: DataFrame, tables: Tables, *roles: LookupRole) -> DataFrame:
    """Add each role's id column. Rows with a null name are kept and get a null id."""
    for role in roles:
        df = df.join(_read_lookup(tables, role), role.name_column, "left")
    return df


def is_completed() -> Column:
    """Return a null-safe predicate for completed bookings. Requires the status name column."""
    return F.col(STATUS.name_column).eqNullSafe(COMPLETED)


def completed_bookings(tables: Tables) -> DataFrame:
    """Return the bookings whose status is exactly ``Completed``."""
    completed = _read_lookup(tables, STATUS).filter(is_completed())
    return tables.read("bookings").join(completed, STATUS.id_column, "left_semi")


def union_lookups(tables: Tables, lookups: Sequence[Lookup] = LOOKUPS) -> DataFrame:
    """Union the lookups into one DataFrame of ``lookup_table``, ``name`` and ``lookup_id``."""
    return union_by_name(
        tables.read(lookup.name).selectExpr(
            f"{literal(lookup.name)} AS lookup_table",
            f"{lookup.name_column} AS name",
            f"{lookup.id_column} AS lookup_id",
        )
        for lookup in lookups
    )


def extend_lookups(
    txn: Transaction, staged: DataFrame, lookups: Sequence[Lookup] = LOOKUPS
) -> None:
    """Insert new names from staging into all the lookups, using a single scan and write.

    New ids exceed every id in the lookup and every id referenced by stored rows, so an orphaned
    foreign key never resolves to a name added later. Ids are not contiguous.
    """
    name_structs = ", ".join(
        f"({literal(lookup.name)} AS lookup_table, {column} AS name)"
        for lookup in lookups
        for column in lookup.fed_by
    )
    existing_entries = union_lookups(txn, lookups)
    new_names = (
        staged.selectExpr(f"inline(array({name_structs}))")
        .filter("name IS NOT NULL")
        .unionByName(existing_entries, allowMissingColumns=True)
        .groupBy("lookup_table", "name")
        .agg(F.max("lookup_id").alias("known_id"))
        .filter("known_id IS NULL")
        .withColumn("sequence", F.pmod(F.xxhash64("name"), F.lit(_NUM_ID_SEQUENCES)))
    )
    row_number = F.row_number().over(
        Window.partitionBy("lookup_table", "sequence").orderBy("name")
    )
    start_id_cases = " ".join(
        f"WHEN {literal(name)} THEN {start_id}L"
        for name, start_id in _next_available_ids(
            txn, existing_entries, lookups
        ).items()
    )
    new_id = f"CASE lookup_table {start_id_cases} END + sequence + {_NUM_ID_SEQUENCES}L * (place - 1)"
    columns = {lookup.id_column: new_id for lookup in lookups}
    columns |= {lookup.name_column: "name" for lookup in lookups}
    new_entries = new_names.withColumn("place", row_number).selectExpr(
        f"lookup_table AS `{TARGET_TABLE_COLUMN}`",
        *(f"{expr} AS {name}" for name, expr in columns.items()),
    )
    txn.append_routed([lookup.name for lookup in lookups], new_entries)


def _next_available_ids(
    txn: Transaction, existing_entries: DataFrame, lookups: Sequence[Lookup]
) -> dict[str, int]:
    max_ids = dict(existing_entries.groupBy("lookup_table").max("lookup_id").collect())
    return {
        table.name: max(
            max_ids.get(table.name, 0), table.marks.get(HIGHEST_ID_IN_USE, 0)
        )
        + 1
        for table in (txn.table(lookup.name) for lookup in lookups)
    }


def _read_lookup(tables: Tables, role: LookupRole) -> DataFrame:
    lookup = role.lookup
    return tables.read(lookup.name).selectExpr(
        f"{lookup.id_column} AS {role.id_column}",
        f"{lookup.name_column} AS {role.name_column}",
    )
