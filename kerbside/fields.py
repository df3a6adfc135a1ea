"""Field definitions for source booking records."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


class FieldKind(Enum):
    """The logical type of a field, which determines how its raw text is parsed."""

    ID = "id"
    LABEL = "label"
    TEXT = "text"
    NUMBER = "number"
    INTEGER = "integer"
    FLAG = "flag"
    DATE = "date"
    TIME = "time"


@dataclass(frozen=True)
class Field:
    """A source field's column name, file header and logical type."""

    name: str
    header: str
    kind: FieldKind


# The 21 fields of the source schema and their file headers, in staging column order.
FIELDS = (
    Field("booking_id", "Booking ID", FieldKind.ID),
    Field("booking_date", "Date", FieldKind.DATE),
    Field("booking_time", "Time", FieldKind.TIME),
    Field("booking_status", "Booking Status", FieldKind.LABEL),
    Field("customer_id", "Customer ID", FieldKind.ID),
    Field("vehicle_type", "Vehicle Type", FieldKind.LABEL),
    Field("pickup_location", "Pickup Location", FieldKind.LABEL),
    Field("drop_location", "Drop Location", FieldKind.LABEL),
    Field("avg_vtat", "Avg VTAT", FieldKind.NUMBER),
    Field("avg_ctat", "Avg CTAT", FieldKind.NUMBER),
    Field("cancelled_rides_by_customer", "Cancelled Rides by Customer", FieldKind.FLAG),
    Field(
        "reason_for_cancelling_by_customer",
        "Reason for cancelling by Customer",
        FieldKind.LABEL,
    ),
    Field("cancelled_rides_by_driver", "Cancelled Rides by Driver", FieldKind.FLAG),
    Field("driver_cancellation_reason", "Driver Cancellation Reason", FieldKind.LABEL),
    Field("incomplete_rides", "Incomplete Rides", FieldKind.FLAG),
    Field("incomplete_rides_reason", "Incomplete Rides Reason", FieldKind.LABEL),
    Field("booking_value", "Booking Value", FieldKind.NUMBER),
    Field("ride_distance", "Ride Distance", FieldKind.NUMBER),
    Field("driver_ratings", "Driver Ratings", FieldKind.NUMBER),
    Field("customer_rating", "Customer Rating", FieldKind.NUMBER),
    Field("payment_method", "Payment Method", FieldKind.LABEL),
)

FIELDS_BY_NAME = {field.name: field for field in FIELDS}
FIELD_NAMES = tuple(FIELDS_BY_NAME)

# Fields required in every file and record, in the order that validation errors are reported.
REQUIRED_NAMES = (
    "booking_id",
    "customer_id",
    "vehicle_type",
    "booking_status",
    "booking_date",
    "booking_time",
)
REQUIRED_FIELDS = tuple(FIELDS_BY_NAME[name] for name in REQUIRED_NAMES)

# (flag, reason) columns for customer cancellations, driver cancellations and incomplete rides.
EVENT_FIELDS = (
    ("cancelled_rides_by_customer", "reason_for_cancelling_by_customer"),
    ("cancelled_rides_by_driver", "driver_cancellation_reason"),
    ("incomplete_rides", "incomplete_rides_reason"),
)

# Lineage columns, which also define ingestion order. Landing table rows have a row_id. File records
# have a line_no and a file_no, which is the file's position within its load batch.
LINEAGE_COLUMNS = {
    "row_id": "bigint",
    "file_no": "bigint",
    "file_name": "string",
    "line_no": "bigint",
}

# Optional columns on records read from files: the fields missing from the file header, and the raw
# text of a line that could not be parsed into fields.
ABSENT_FIELDS = "absent_fields"
MALFORMED_LINE = "malformed_line"
