"""Small edge-case tables with nulls, ties, boundary values, orphaned foreign keys and hot keys.

All data here, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from kerbside.fields import FIELDS, FieldKind

_NULL_VALUES = [None, "", "null", "NA", "#N/A N/A", "nan"]
_EDGE_CASE_TEXT = {
    FieldKind.ID: [
        '"B1"',
        ' " B2 " ',
        "b1",
        " ",
        '""',
        "\tB3\xa0",
        "Б4",
        "\U0001f695",
        " null ",
    ],
    FieldKind.LABEL: [
        " COMPLETED\t",
        "o'tarrin 3RD",
        "éTOILE/d'or (sud)",
        "СЕВЕРНЫЙ порт",
        "a| b|c",
        "two  spaces",
        "McDonald",
        'the "Old", Mill',
        " nan ",
        "\xa0",
        "x" * 300,
    ],
    FieldKind.NUMBER: [
        "+7",
        ".5",
        "5.",
        "1.2e1",
        "-0",
        "-0.001",
        "4.995",
        "133.085",
        "5.01",
        "12d",
        "1,250",
        "0x1F",
        "1e9",
        "999999999.995",
        "Infinity",
        "٣",
        " 4\xa0",
    ],
    FieldKind.FLAG: ["1", "1.0", " 1", "1.5", "2.7", "-1.9", "0", "yes"],
    FieldKind.DATE: [
        " 2025-3-9 ",
        "2025-02-29",
        "2024-02-29",
        "25-01-05",
        "0001-01-01",
        "9999-12-31",
    ],
    FieldKind.TIME: [
        "9:5:0",
        "02:30:00",
        "23:59:59",
        "24:00:00",
        "10:30",
        "10:30:60",
        "1:02:03\t",
    ],
}
_DAYS = [
    "2022-09-30",
    "2023-03-12",
    "2023-12-31",
    "2024-01-01",
    "2024-03-10",
    "2024-03-11",
]
_DAYS += ["2024-06-30", "2024-07-01", "2024-09-02", "2024-09-30", None]
_TIMES = [
    "23:45:00",
    "00:15:00",
    "00:15:01",
    "01:59:59",
    "02:29:59",
    "03:59:59",
    "04:00:00",
]
_TIMES += ["9:05:00", "24:00:00", None]
_LOCATIONS = [
    "Airfield",
    "Airfeld",
    "North Gate",
    "north gate",
    "Mill",
    "Café, Sud",
    "",
    "Unused",
]
_LOG_LEVELS = [
    (10, "DEBUG"),
    (25, "NOTICE"),
    (30, "ERROR"),
    (40, "ERROR"),
    (40, "x"),
    (50, "CRITICAL"),
]
_OVERSIZED_TEXT = "Ü" * 101


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    return {
        "raw_rides": _raw_rides(rng),
        "ride_file_lines": _file_lines(rng),
        "stg_rides": _staging(rng),
        "bookings": _bookings(rng),
        "cancellations": [
            {
                "booking_id": f"B{number}",
                "cancelled_by": rng.choice(
                    ["CUSTOMER", "CUSTOMER", "DRIVER", "driver", ""]
                ),
                "reason_id": rng.choice([1, 2, 3, 7, None]),
            }
            for number in rng.sample(range(60, 560), 200)
        ],
        "incomplete_rides": [
            {"booking_id": f"B{number}", "reason_id": rng.choice([1, 7, 8, 9, None])}
            for number in rng.sample(range(60, 560), 60)
        ],
        "booking_statuses": _lookup(
            "status", ["Completed", "Incomplete", "completed", "Unused"]
        ),
        "vehicle_types": _lookup(
            "vehicle_type", ["Trike", "City Hatch", "Flat", "Free", "Unused"]
        ),
        "locations": _lookup("location", _LOCATIONS),
        "payment_methods": [
            {"payment_method_id": 1, "method_name": "Cash"},
            {"payment_method_id": 3, "method_name": ""},
        ],
        "ride_reasons": [
            {
                "reason_id": reason_id,
                "reason_kind": kind,
                "reason_description": description,
            }
            for reason_id, kind, description in [
                (1, "cancellation", "Other"),
                (2, "cancellation", "Too Far"),
                (7, "incomplete", "Other"),
                (8, "incomplete", "Flat Tyre"),
                (9, "Incomplete", "Of No Kind"),
            ]
        ],
        "log_records": _log(rng),
    }


def _lookup(prefix: str, names: list[str]) -> list[dict]:
    return [
        {f"{prefix}_id": n, f"{prefix}_name": name}
        for n, name in enumerate(names, start=1)
    ]


def _skewed_choice(rng: random.Random, hot_value, other_value):
    return hot_value if rng.random() < 1 / 3 else other_value


def _record(rng: random.Random) -> dict:
    record = {
        "booking_id": _skewed_choice(rng, "B1", f"B{rng.randrange(160)}"),
        "booking_date": rng.choice(
            ["2025-03-05", "2025-03-09", "2025-03-30", "2023-01-01"]
        ),
        "booking_time": rng.choice(["02:30:00", "12:00:00", "12:00:01"]),
        "booking_status": rng.choice(["Completed", "Customer Cancelled", "Incomplete"]),
        "customer_id": _skewed_choice(rng, "DESK", f"C{rng.randrange(9)}"),
        "vehicle_type": rng.choice(["Trike", "MOTO"]),
        "pickup_location": rng.choice(_LOCATIONS),
        "booking_value": rng.choice(["100", "100.0", "80.5"]),
        "ride_distance": "4.2",
    }
    record |= rng.choice(
        [
            {},
            {
                "cancelled_rides_by_customer": "1",
                "reason_for_cancelling_by_customer": "other",
            },
            {
                "cancelled_rides_by_driver": "1",
                "driver_cancellation_reason": "Shift Ended",
            },
            {"incomplete_rides": "1", "incomplete_rides_reason": "Too Far"},
        ]
    )
    for field in rng.sample(FIELDS, rng.randrange(5)):
        record[field.name] = rng.choice(
            _EDGE_CASE_TEXT[field.kind] + _NULL_VALUES[: rng.randrange(7)]
        )
    return record


def _raw_rides(rng: random.Random) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "file_name": _skewed_choice(rng, "big.csv", f"day {rng.randrange(6)}.csv"),
            "received_at": datetime(2025, 3, 8, 12)
            + timedelta(rng.choice([0, 1, 4, 7, 8, 25])),
            **_record(rng),
        }
        for row_id in rng.sample(range(-50, 5000), 900)
    ]


def _csv_lines(rng: random.Random, headers: list[str]) -> list[str]:
    names_by_header = {field.header.lower(): field.name for field in FIELDS}
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(headers)
    for record in (_record(rng) for _ in range(40)):
        writer.writerow(
            record.get(names_by_header.get(header.lower())) for header in headers
        )
    lines = buffer.getvalue().split("\n")
    malformed_lines = [lines[1] + ",surplus", 'B8,"open', '"B9"x,1']
    return [*lines, *malformed_lines, "B7,2025-01-01", 'B"10, "a" ', " "]


def _json_lines(rng: random.Random, without: str = "") -> list[str]:
    lines = []
    for record in (_record(rng) for _ in range(40)):
        payload = {
            f.header: record[f.name]
            for f in FIELDS
            if f.name in record and f.name != without
        }
        payload |= rng.choice(
            [{}, {"avg ctat": 12.5}, {"Tip": None}, {"Drop Location": [1, "a"]}]
        )
        if "avg ctat" in payload:
            payload.pop("Avg CTAT", None)
        lines.append(json.dumps(payload, ensure_ascii=rng.random() < 0.5))
    malformed_lines = [
        lines[0][:40],
        lines[0] + " x",
        lines[0] + lines[1],
        f"{lines[0]},{lines[1]}",
    ]
    return [
        *lines,
        *malformed_lines,
        "",
        "{}",
        "null",
        f"[{lines[0]}]",
        "{'Time': 1}",
        '{"Time": 01}',
    ]


def _file_lines(rng: random.Random) -> list[dict]:
    headers = [field.header for field in FIELDS]
    files = {
        "north/plain.csv": _csv_lines(rng, headers),
        "north/mixed up+50%=.CSV": _csv_lines(
            rng, ["Tip", *map(str.upper, reversed(headers))]
        ),
        "север/no distance.csv": _csv_lines(
            rng, [h for h in headers if h != "Ride Distance"]
        ),
        "padded header.csv": _csv_lines(rng, [" Booking ID", *headers[2:]]),
        "broken header.csv": ['"Booking ID,Date', "B1,2025-01-01"],
        "headers only.csv": [",".join(headers)],
        "events.json": _json_lines(rng),
        "no value.JSON": _json_lines(rng, without="booking_value"),
        "no customer.json": _json_lines(rng, without="customer_id"),
        "no object.json": ["[1, 2]"],
        "notes.TXT": ["hello", ""],
        "v1.csv/readme": ["hello"],
    }
    numbered_lines = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    rng.shuffle(numbered_lines)
    columns = ("line_id", "file_name", "line_no", "line_text")
    return [
        dict(zip(columns, (line_id, *line)))
        for line_id, line in enumerate(numbered_lines)
    ]


def _staging(rng: random.Random) -> list[dict]:
    versions = {}
    for _ in range(400):
        booking_id = _skewed_choice(
            rng, "B1", rng.choice([None, "", *(f"B{n}" for n in range(40, 130))])
        )
        minutes = rng.choice(
            [0, 1, 2, 61, 62, 1439, 1440, 1441, 4000]
        ) + 7 * rng.randrange(6)
        ingestion_ts = datetime(2024, 11, 30) + timedelta(minutes=minutes)
        versions[booking_id, ingestion_ts] = {
            "booking_id": booking_id,
            "ingestion_ts": ingestion_ts,
            "booking_date": rng.choice(_DAYS),
            "booking_time": rng.choice(_TIMES),
            "booking_status": rng.choice(["Completed"] * 8 + ["Lost", None]),
            "customer_id": rng.choice(
                ["DESK", "desk", "", "\U0001f695" * 20, _OVERSIZED_TEXT, None]
            ),
            "vehicle_type": rng.choice(["Trike", "Moto", "", None]),
            "pickup_location": rng.choice(
                [*_LOCATIONS, "Airfield ", "Nort Gate", _OVERSIZED_TEXT, None]
            ),
            "drop_location": rng.choice(["Airfield", "Airfold", "Nort Gate", None]),
            "cancelled_rides_by_customer": rng.choice([0, 0, 1, 1.5, 2, None]),
            "reason_for_cancelling_by_customer": rng.choice(
                ["Other", "Flat Tyre", "", None]
            ),
            "cancelled_rides_by_driver": rng.choice([0, 1, None]),
            "driver_cancellation_reason": rng.choice(
                ["Too Far", _OVERSIZED_TEXT, None]
            ),
            "incomplete_rides": rng.choice([0, 1, 2, None]),
            "incomplete_rides_reason": rng.choice(["Other", "Too Far", "", None]),
            "booking_value": rng.choice([100, 100, 100, -100000000, None]),
            "avg_vtat": rng.choice([9999.99, 10000, None]),
        }
    rows = list(versions.values())
    return [
        *rows,
        *rng.sample(rows, 40),
        {"booking_id": "BLANK", "ingestion_ts": "2024-10-01"},
    ]


def _bookings(rng: random.Random) -> list[dict]:
    rows = [{"booking_id": "BLANK", "status_id": 5}]
    for number in range(100, 500):
        vehicle_type_id = rng.choice([1, 1, 1, 2, 3, 4, 6, None])
        fare = rng.choice([0, -5, 9000, None, *(90 + step / 4 for step in range(20))])
        rows.append(
            {
                "booking_id": f"B{number}",
                "booking_date": _skewed_choice(
                    rng, date(2024, 3, 10), rng.choice(_DAYS)
                ),
                "booking_time": rng.choice(_TIMES),
                "status_id": rng.choice([1, 1, 1, 1, 2, 3, 5, None]),
                "customer_id": _skewed_choice(
                    rng, "DESK", rng.choice(["", None, *"abcdefghijklmnop"])
                ),
                "vehicle_type_id": vehicle_type_id,
                "pickup_location_id": _skewed_choice(
                    rng, 1, rng.choice([1, 2, 3, 4, 7, 9, None])
                ),
                "drop_location_id": rng.choice([1, 2, 3, 5, 6, 9, None]),
                "avg_vtat": rng.choice([-1, 0, 2.99, 3, 29.99, 30, 77, None]),
                "avg_ctat": rng.choice([5, 7.5, 7.51, 30, None]),
                "booking_value": {3: 40.1, 4: None}.get(vehicle_type_id, fare),
                "ride_distance": _skewed_choice(
                    rng, 4.99, rng.choice([-0.5, 0, 4, 5, 100, 500, None])
                ),
                "driver_rating": rng.choice([4.5, 3.33, None]),
                "customer_rating": rng.choice([1, 4.9, 5, None]),
                "payment_method_id": rng.choice([1, 1, 3, 4, None]),
            }
        )
    return rows


def _log(rng: random.Random) -> list[dict]:
    summary = "Run complete | rows: 900 | loaded: 860 | rejected: 31 | duplicates: 9 | seconds: "
    messages = [summary + suffix for suffix in ("1.25", "0", "1.", "2\n", "")]
    messages += [
        "Run aborted",
        "run aborted",
        "Timeout 30\nline 7\n",
        "Timeout 450",
        "",
        "é \0",
    ]
    start_times = [
        datetime(2024, 10, 27, 23, 50),
        datetime(2024, 11, 3, 1, 50),
        datetime(2024, 11, 18),
    ]
    rows = []
    for log_id in range(500):
        offset = timedelta(
            seconds=300 * rng.randrange(12), microseconds=rng.choice([0, 0, 1])
        )
        level, level_name = rng.choice(_LOG_LEVELS)
        rows.append(
            {
                "log_id": log_id,
                "asctime": rng.choice(start_times) + offset,
                "levelno": level,
                "levelname": level_name,
                "module": rng.choice(["loader", "loader", "", None]),
                "lineno": rng.choice([7, None]),
                "message": rng.choice(messages),
                "created_at": rng.choice([*start_times, None]),
            }
        )
    return rows
