"""Tests for parsing and cleaning raw string fields. The corrupted values are synthetic."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.fields import FIELDS_BY_NAME, FIELD_NAMES
from kerbside.functions.text import MISSING_TOKENS
from kerbside.operators.cleaning import (
    rename_headers_to_fields,
    clean,
    parse_fields,
    staged_value_sql,
)
from kerbside.sources.tables import literal_df
from tests.support import collect_sorted

CASES = {
    "booking_id": {
        ' "123" ': "123",
        "\tab\xa0": "ab",
        'a"b': "ab",
        '""': "",
        " NA": "NA",
    },
    "vehicle_type": {
        "  sedan ": "Sedan",
        "MOTO": "Moto",
        "McDonald": "Mcdonald",
        "E-Scooter": "E-Scooter",
        "o'tarrin 3RD": "O'Tarrin 3Rd",
        "wrong-address (ac)": "Wrong-Address (Ac)",
        "éTOILE  СЕВЕР": "Étoile  Север",
        "a| b|c": "A| B|C",
        "Trike\n": "Trike",
        " nan ": None,
        " \xa0": "",
    },
    "booking_value": {
        "100.5": 100.5,
        " +7\t": 7.0,
        ".5": 0.5,
        "5.": 5.0,
        "1.2E1": 12.0,
        "999999999.9": 999999999.9,
        **dict.fromkeys(
            ["1e9", "-1e999", "12d", "1,250", "0x1F", "Infinity", ".", "1e", "٣"]
        ),
    },
    "incomplete_rides": {
        "1": 1,
        "1.0": 1,
        "2.7": 2,
        "-1.9": -1,
        "yes": 0,
        None: 0,
        "1e12": 0,
    },
    "booking_date": {
        "2024-01-01": date(2024, 1, 1),
        " 2024-2-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "2025-13-01", "25-01-05", "2025-01", "2025-01-05T1"]
        ),
    },
    "booking_time": {
        "10:30:00": "10:30:00",
        " 9:5:0": "09:05:00",
        **dict.fromkeys(["10:30", "24:00:00", "10:60:00", "10:30:60", "10:30:00.5"]),
    },
}


def read(spark, field: str, raw_values) -> list:
    raw_df = literal_df(
        spark, {"row_id": "int", field: "string"}, enumerate(raw_values)
    )
    return [
        value for _, value in collect_sorted(clean(raw_df, [field], keep=["row_id"]))
    ]


@pytest.mark.parametrize("field", CASES)
def test_parses_each_field_type(spark, field):
    assert dict(zip(CASES[field], read(spark, field, CASES[field]))) == CASES[field]


def test_missing_value_tokens_become_null(spark):
    assert set(read(spark, "customer_id", MISSING_TOKENS)) == {None}


def test_normalizes_negative_zero(spark):
    assert list(map(str, read(spark, "booking_value", ["-0", "-0.0e3"]))) == [
        "0.0",
        "0.0",
    ]


def test_rounds_amounts_without_floating_point_error(spark):
    cases = {
        "133.085": "133.09",
        "-4.125": "-4.13",
        "1.00499999999999999999999": "1.00",
        "5e-3": "0.01",
        "1e-999999": "0.00",
        "999999999.995": "1000000000.00",
    }
    field = FIELDS_BY_NAME["booking_value"]
    parsed_df = parse_fields(
        literal_df(spark, {field.name: "string"}, zip(cases)), [field]
    )
    rounded = dict(
        collect_sorted(parsed_df.selectExpr(field.name, staged_value_sql(field)))
    )
    assert rounded == {text: Decimal(amount) for text, amount in cases.items()}


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("aBéЖ3 -'|$\\\t\xa0", max_size=9), min_size=60, max_size=60))
def test_label_cleaning_matches_python_reference(spark, raw_labels):
    def to_title_case(text: str) -> str | None:
        title_cased = re.sub(
            r"[^\W\d]+", lambda match: match[0].capitalize(), text.strip()
        )
        return title_cased if text else None

    assert read(spark, "pickup_location", raw_labels) == list(
        map(to_title_case, raw_labels)
    )


def test_long_labels_are_not_truncated(spark):
    assert read(spark, "pickup_location", ["Ab " * 40_000 + "cd"]) == [
        "Ab " * 40_000 + "Cd"
    ]


def test_renames_headers_case_insensitively_and_keeps_unknown_columns(spark):
    headers = ["BOOKING ID", "Reason for Cancelling by Customer", "Tip"]
    renamed_df = rename_headers_to_fields(
        literal_df(spark, dict.fromkeys(headers, "string"), [])
    )
    assert renamed_df.columns == [
        "booking_id",
        "reason_for_cancelling_by_customer",
        "Tip",
    ]


def test_accepts_missing_and_non_string_columns(spark):
    input_df = literal_df(
        spark, {"Booking ID": "int", "Avg VTAT": "double"}, [(7, 2.5)]
    )
    cleaned = clean(input_df).first()
    assert tuple(cleaned.asDict()) == FIELD_NAMES
    assert (cleaned.booking_id, cleaned.avg_vtat) == ("7", 2.5)
    assert (cleaned.vehicle_type, cleaned.incomplete_rides) == (None, 0)
