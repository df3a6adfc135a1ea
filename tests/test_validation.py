"""Test the booking validation rules and their reject reasons."""

from __future__ import annotations

import pytest

from kerbside.operators.validation import (
    RULES,
    ValidationRule,
    validate_records,
    split_valid,
)
from kerbside.plans.steps import validate_rides
from tests.records import landed
from tests.support import collect_sorted, values

BY_CUSTOMER = "cancelled_rides_by_customer"
BY_DRIVER = "cancelled_rides_by_driver"

CASES = [
    ({}, None),
    ({"customer_id": "N/A"}, "Customer ID is NULL"),
    ({"customer_id": " ", "booking_date": "never"}, None),
    (
        {"booking_status": "  COMPLETED\xa0", "booking_value": "12d"},
        "Booking Value required for completed rides",
    ),
    ({"booking_status": "Pending", "booking_value": None}, None),
    ({"driver_ratings": "1", "customer_rating": "5.0"}, None),
    ({"driver_ratings": "bad"}, None),
    ({"driver_ratings": "5.001"}, "Driver Ratings outside allowed range 1.0-5.0"),
    ({"avg_vtat": "-0"}, None),
    ({"avg_ctat": "-0.001"}, "Avg CTAT cannot be negative"),
    (
        {BY_CUSTOMER: "1", BY_DRIVER: "1.0"},
        "Both customer and driver cancellation flags set",
    ),
    ({BY_CUSTOMER: "1", BY_DRIVER: "2"}, None),
    (
        {BY_CUSTOMER: "1.5", "reason_for_cancelling_by_customer": " "},
        "Customer cancellation reason provided but flag not set",
    ),
    (
        {"driver_cancellation_reason": "Far"},
        "Driver cancellation reason provided but flag not set",
    ),
    (
        {BY_DRIVER: "1", "incomplete_rides": "1"},
        "Ride cannot be both cancelled and incomplete",
    ),
    ({"incomplete_rides_reason": "Other"}, None),
    (
        {
            "booking_value": "-10",
            "customer_rating": "0.5",
            "booking_time": None,
            "booking_id": "",
        },
        "Booking ID is NULL; Time is NULL; Customer Rating outside allowed range 1.0-5.0;"
        " Booking Value cannot be negative",
    ),
]


def test_reject_reasons_are_listed_in_order(spark):
    validated_df = validate_records(
        landed(spark, *(overrides for overrides, _ in CASES))
    )
    reasons = [
        reason for _, reason in collect_sorted(validated_df, "row_id", "reject_reason")
    ]
    assert reasons == [reason for _, reason in CASES]


def test_missing_required_column_raises(spark):
    with pytest.raises(
        ValueError, match=r"Missing required columns: \['Customer ID', 'Time'\]"
    ):
        validate_records(landed(spark, {}).drop("booking_time", "customer_id"))


def test_stored_table_missing_required_column_raises(spark, tmp_path):
    landed(spark, {}).drop("booking_date").write.parquet(
        str(tmp_path / "raw_rides.parquet")
    )
    with pytest.raises(ValueError, match=r"Missing required columns: \['Date'\]"):
        validate_rides(spark, str(tmp_path))


def test_missing_optional_columns_pass_validation(spark):
    raw_df = landed(spark, {}).drop("ride_distance", "driver_ratings", BY_DRIVER)
    assert values(validate_records(raw_df), "reject_reason") == [None]


def test_split_valid_separates_rejects_without_modifying_values(spark):
    valid_df, rejected_df = split_valid(
        landed(spark, {"vehicle_type": " moto"}, {"avg_vtat": "-1"})
    )
    assert collect_sorted(valid_df, "row_id", "vehicle_type") == [(1, " moto")]
    assert collect_sorted(rejected_df, "row_id", "reject_reason") == [
        (2, "Avg VTAT cannot be negative")
    ]


def test_custom_rules_are_applied(spark):
    rules = (
        *RULES,
        ValidationRule(
            "circle", "Pickup equals drop", "pickup_location = drop_location"
        ),
    )
    raw_df = landed(spark, {}, {"pickup_location": "Mill", "drop_location": "Mill"})
    assert values(validate_records(raw_df, rules), "reject_reason") == [
        None,
        "Pickup equals drop",
    ]
