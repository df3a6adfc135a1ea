"""Schemas and relationships of the staging, log and core tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbside.fields import LINEAGE_COLUMNS
from kerbside.sources.tables import INPUT_COLUMNS, Columns
from kerbside.warehouse.store import Table

_RATING_TYPE = "decimal(3,2)"
# Wide enough for any value that passes cleaning, so loads cannot overflow.
_AMOUNT_TYPE = "decimal(12,2)"


def _widen_decimals(columns: Columns) -> dict[str, str]:
    return {
        name: (
            _AMOUNT_TYPE
            if dtype.startswith("decimal") and dtype != _RATING_TYPE
            else dtype
        )
        for name, dtype in columns.items()
    }


@dataclass(frozen=True)
class Lookup:
    """A lookup table that maps each name in its source staging columns to a stable surrogate key."""

    name: str
    id_column: str
    name_column: str
    fed_by: tuple[str, ...]

    @property
    def table(self) -> Table:
        """The lookup's table definition."""
        return Table(self.name, {self.id_column: "bigint", self.name_column: "string"})


STATUSES = Lookup("booking_statuses", "status_id", "status_name", ("booking_status",))
VEHICLE_TYPES = Lookup(
    "vehicle_types", "vehicle_type_id", "vehicle_type_name", ("vehicle_type",)
)
PAYMENT_METHODS = Lookup(
    "payment_methods", "payment_method_id", "method_name", ("payment_method",)
)
LOCATIONS = Lookup(
    "locations", "location_id", "location_name", ("pickup_location", "drop_location")
)
CANCELLATION_REASONS = Lookup(
    "cancellation_reasons",
    "reason_id",
    "reason_description",
    ("reason_for_cancelling_by_customer", "driver_cancellation_reason"),
)
INCOMPLETE_REASONS = Lookup(
    "incomplete_reasons",
    "reason_id",
    "reason_description",
    ("incomplete_rides_reason",),
)
BOOKING_LOOKUPS = (STATUSES, VEHICLE_TYPES, LOCATIONS, PAYMENT_METHODS)
LOOKUPS = (*BOOKING_LOOKUPS, CANCELLATION_REASONS, INCOMPLETE_REASONS)


@dataclass(frozen=True)
class LookupRole:
    """A foreign key from a core table to a lookup, with the output alias for the lookup's name."""

    table: str
    id_column: str
    lookup: Lookup
    name_column: str


STATUS = LookupRole("bookings", "status_id", STATUSES, "status_name")
VEHICLE = LookupRole("bookings", "vehicle_type_id", VEHICLE_TYPES, "vehicle_type_name")
PICKUP = LookupRole("bookings", "pickup_location_id", LOCATIONS, "pickup_name")
DROP = LookupRole("bookings", "drop_location_id", LOCATIONS, "drop_name")
PAYMENT = LookupRole("bookings", "payment_method_id", PAYMENT_METHODS, "method_name")
CANCELLATION_REASON = LookupRole(
    "cancellations", "reason_id", CANCELLATION_REASONS, "reason_description"
)
INCOMPLETE_REASON = LookupRole(
    "incomplete_rides", "reason_id", INCOMPLETE_REASONS, "reason_description"
)
BOOKING_ROLES = (STATUS, VEHICLE, PICKUP, DROP, PAYMENT)
ROLES = (*BOOKING_ROLES, CANCELLATION_REASON, INCOMPLETE_REASON)

# Maps staging column names to booking column names, where they differ.
BOOKING_NAME_COLUMNS: Mapping[str, str] = {
    "booking_status": STATUS.name_column,
    "vehicle_type": VEHICLE.name_column,
    "pickup_location": PICKUP.name_column,
    "drop_location": DROP.name_column,
    "payment_method": PAYMENT.name_column,
    "driver_ratings": "driver_rating",
}

STG_RIDES = Table(
    "stg_rides",
    {
        **_widen_decimals(INPUT_COLUMNS["stg_rides"]),
        **LINEAGE_COLUMNS,
        "copies": "bigint",
    },
)
STG_REJECTS = Table(
    "stg_rejects",
    {
        "reject_id": "string",
        "source_name": "string",
        "raw_record": "string",
        "reject_reason": "string",
        "ingestion_ts": "timestamp_ntz",
        **LINEAGE_COLUMNS,
    },
)
RUN_COUNTS = (
    "total_rows",
    "malformed_rows",
    "rejected_rows",
    "duplicate_rows",
    "loaded_rows",
)
INGEST_RUNS = Table(
    "ingest_runs",
    {
        "file_name": "string",
        "outcome": "string",
        "error": "string",
        **dict.fromkeys(RUN_COUNTS, "bigint"),
        "loaded_value": "decimal(28,2)",
        "started_at": "timestamp_ntz",
        "seconds": "double",
    },
)
# Runs whose rows are staged but not yet transferred to the core tables.
OPEN_RUNS = Table("open_runs", INGEST_RUNS.columns)

_LOG_COLUMNS = {**INPUT_COLUMNS["log_records"], "log_month": "date"}
ERROR_LOG = Table("error_log", _LOG_COLUMNS, divided_by="log_month")
DATA_LOG = Table("data_log", _LOG_COLUMNS, divided_by="log_month")
ALERT_OUTBOX = Table("alert_outbox", INPUT_COLUMNS["log_records"])

BOOKINGS = Table(
    "bookings", _widen_decimals(INPUT_COLUMNS["bookings"]), month_of="booking_date"
)

STAGING_TABLES = (STG_RIDES, STG_REJECTS, ERROR_LOG, DATA_LOG)
CORE_TABLES = (
    *(lookup.table for lookup in LOOKUPS),
    Table("customers", {"customer_id": "string"}),
    BOOKINGS,
    Table("cancellations", INPUT_COLUMNS["cancellations"]),
    Table("incomplete_rides", INPUT_COLUMNS["incomplete_rides"]),
)
CORE_TABLE_NAMES = tuple(table.name for table in CORE_TABLES)


def arrival_order(staged: DataFrame) -> list[str]:
    """Return the columns that sort staged rows in arrival order."""
    return [
        "ingestion_ts",
        *(column for column in LINEAGE_COLUMNS if column in staged.columns),
    ]
