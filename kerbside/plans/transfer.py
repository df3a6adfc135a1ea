"""Load flat staging rows into the ten normalized core tables, inserting only new rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.fields import EVENT_FIELDS
from kerbside.functions.text import literal
from kerbside.operators.dedup import anti_join_on_key, keep_first, semi_join_on_key
from kerbside.session import run_concurrently
from kerbside.sources.tables import Dataset, Tables, literal_df, union_by_name
from kerbside.warehouse.lookups import extend_lookups, with_lookup_ids
from kerbside.warehouse.schema import (
    BOOKING_NAME_COLUMNS,
    BOOKING_ROLES,
    CANCELLATION_REASON,
    CORE_TABLE_NAMES,
    INCOMPLETE_REASON,
    LookupRole,
    arrival_order,
)
from kerbside.warehouse.setup import import_tables, init_warehouse
from kerbside.warehouse.store import Transaction, Warehouse

# Bookmark on the fact table that records the last staging position transferred.
TRANSFER_BOOKMARK = "transferred_up_to"

# Non-key booking columns, with lookup names in place of lookup ids.
BOOKING_VALUE_COLUMNS = (
    "booking_date",
    "booking_time",
    "customer_id",
    *(role.name_column for role in BOOKING_ROLES),
    "avg_vtat",
    "avg_ctat",
    "booking_value",
    "ride_distance",
    "driver_rating",
    "customer_rating",
)

# Primary key of each core table that grows with ride volume.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "bookings": "booking_id",
    "cancellations": "booking_id",
    "incomplete_rides": "booking_id",
}

# Returns the existing keys of one of these tables. May omit keys that are not in the incoming data.
ExistingKeyLookup = Callable[[str], DataFrame]


def transfer(warehouse: Warehouse) -> Transaction:
    """Bring the core tables up to date with staging and return the committed transaction.

    The first transfer is a full load that joins whole tables. Later transfers are incremental: they
    read only newly staged loads and filter the core tables to those keys to avoid shuffling them.
    """
    with warehouse.transaction() as change:
        bookmark = change.table("bookings").marks.get(TRANSFER_BOOKMARK)
        end_position = change.base.position("stg_rides")
        if end_position not in (None, bookmark):
            staged = change.base.read("stg_rides", after=bookmark)
            insert_staged(
                change,
                staged,
                stored=build_existing_key_lookup(change, staged) if bookmark else None,
            )
            change.mark("bookings", TRANSFER_BOOKMARK, end_position)
    return change


def build_existing_key_lookup(core: Tables, staged: DataFrame) -> ExistingKeyLookup:
    """Build a lookup of core keys found in ``staged``, which should be small relative to the core."""
    return lambda name: semi_join_on_key(core.read(name), staged, PRIMARY_KEYS[name])


def get_incoming_keys(staged: DataFrame) -> DataFrame:
    """Return the ``table_name`` and ``key`` of each core row that ``staged`` could insert."""
    customer_cancelled, driver_cancelled, incomplete = (
        f"{flag} = 1 AND {reason} IS NOT NULL" for flag, reason in EVENT_FIELDS
    )
    conditions = {
        "cancellations": f"{customer_cancelled} OR {driver_cancelled}",
        "incomplete_rides": incomplete,
    }
    stack_args = (
        f"'{name}', IF({conditions.get(name, 'true')}, {key}, NULL)"
        for name, key in PRIMARY_KEYS.items()
    )
    return staged.selectExpr(
        f"stack({len(PRIMARY_KEYS)}, {', '.join(stack_args)}) (table_name, key)"
    ).dropna()


def insert_staged(
    change: Transaction,
    staged: DataFrame,
    customer_first: bool = True,
    stored: ExistingKeyLookup | None = None,
) -> None:
    """Insert new rows from ``staged`` into all ten core tables.

    Existing keys come from ``stored`` if provided, and otherwise from the tables themselves.
    """

    def insert_lookups_then_facts() -> None:
        extend_lookups(change, staged)
        fact_inserts = [
            partial(insert_bookings, change, staged, stored),
            partial(insert_cancellations, change, staged, customer_first, stored),
            partial(insert_incomplete_rides, change, staged, stored),
        ]
        run_concurrently(change.spark, fact_inserts)

    customer_insert = partial(insert_customers, change, staged, stored)
    run_concurrently(change.spark, [insert_lookups_then_facts, customer_insert])


def insert_customers(
    change: Transaction, staged: DataFrame, stored: ExistingKeyLookup | None = None
) -> None:
    """Insert staged customer ids that are not already in the core."""
    candidates_df = staged.select("customer_id").dropna().distinct()
    change.append(
        "customers", _filter_new_rows(candidates_df, "customers", stored or change.read)
    )


def insert_bookings(
    change: Transaction, staged: DataFrame, stored: ExistingKeyLookup | None = None
) -> None:
    """Insert the earliest staged version of each new booking. Its lookup values must already exist."""
    earliest_df = keep_first(
        booking_versions(staged), ["booking_id"], arrival_order(staged)
    )
    change.append(
        "bookings",
        to_booking_facts(
            _filter_new_rows(earliest_df, "bookings", stored or change.read), change
        ),
    )


def insert_cancellations(
    change: Transaction,
    staged: DataFrame,
    customer_first: bool = True,
    stored: ExistingKeyLookup | None = None,
) -> None:
    """Insert one cancellation per booking that has a flag of 1 and the corresponding reason.

    With ``customer_first``, a customer cancellation takes precedence even over an earlier driver
    cancellation. Otherwise the earliest is kept, the only policy a stream never has to revise.
    """
    arrival_cols = arrival_order(staged)
    candidates_df = staged.filter(
        "cancelled_rides_by_customer = 1 OR cancelled_rides_by_driver = 1"
    )
    candidates_df = candidates_df.selectExpr(
        "booking_id",
        *arrival_cols,
        "stack(2, 'CUSTOMER', cancelled_rides_by_customer, reason_for_cancelling_by_customer,"
        " 'DRIVER', cancelled_rides_by_driver, driver_cancellation_reason)"
        " AS (cancelled_by, flag, reason_description)",
    )
    # CUSTOMER sorts before DRIVER.
    order = (
        ["cancelled_by", *arrival_cols]
        if customer_first
        else [*arrival_cols, "cancelled_by"]
    )
    flagged_df = candidates_df.filter("flag = 1").drop("flag")
    _insert_events(
        change, CANCELLATION_REASON, flagged_df, order, stored or change.read
    )


def insert_incomplete_rides(
    change: Transaction, staged: DataFrame, stored: ExistingKeyLookup | None = None
) -> None:
    """Insert one incomplete ride per booking, from its earliest flagged row that has a reason."""
    arrival_cols = arrival_order(staged)
    candidates_df = staged.filter("incomplete_rides = 1").selectExpr(
        "booking_id", *arrival_cols, "incomplete_rides_reason AS reason_description"
    )
    _insert_events(
        change, INCOMPLETE_REASON, candidates_df, arrival_cols, stored or change.read
    )


def booking_versions(staged: DataFrame) -> DataFrame:
    """Return the staged rows that have a booking id, using the core booking column names."""
    return (
        staged.filter("booking_id IS NOT NULL")
        .withColumnsRenamed(dict(BOOKING_NAME_COLUMNS))
        .selectExpr("booking_id", *BOOKING_VALUE_COLUMNS, *arrival_order(staged))
    )


def to_booking_facts(versions_df: DataFrame, core: Tables) -> DataFrame:
    """Resolve each booking's lookup names to ids."""
    return with_lookup_ids(versions_df, core, *BOOKING_ROLES)


def transfer_stage_to_core(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Transfer staging into a copy of the core and return row count changes for all ten tables."""
    dataset = Dataset(spark, folder)
    warehouse = import_tables(init_warehouse(spark, root), dataset)
    import_tables(warehouse, dataset, ["stg_rides"], copy=False)
    return row_count_changes(transfer(warehouse))


def row_count_changes(change: Transaction) -> DataFrame:
    """Return the row count of each core table before and after a transaction."""
    dfs = [literal_df(change.spark, {"table_name": "string"}, zip(CORE_TABLE_NAMES))]
    for name in CORE_TABLE_NAMES:
        table_name_expr = f"{literal(name)} AS table_name"
        dfs.append(
            change.base.read(name).selectExpr(table_name_expr, "false AS inserted")
        )
        dfs.append(change.added(name).selectExpr(table_name_expr, "true AS inserted"))
    return (
        union_by_name(dfs)
        .groupBy("table_name")
        .agg(
            F.count_if(~F.col("inserted")).alias("rows_before"),
            F.count_if("inserted").alias("rows_inserted"),
            F.count("inserted").alias("rows_after"),
        )
    )


def _insert_events(
    change: Transaction,
    role: LookupRole,
    candidates_df: DataFrame,
    order: list[str],
    stored: ExistingKeyLookup,
) -> None:
    candidates_df = candidates_df.filter(
        "booking_id IS NOT NULL AND reason_description IS NOT NULL"
    )
    new_events_df = _filter_new_rows(
        keep_first(candidates_df, ["booking_id"], order), role.table, stored
    )
    change.append(role.table, with_lookup_ids(new_events_df, change, role))


def _filter_new_rows(
    candidates_df: DataFrame, name: str, stored: ExistingKeyLookup
) -> DataFrame:
    return anti_join_on_key(candidates_df, stored(name), PRIMARY_KEYS[name])
