"""Tests for ingesting files from disk. The malformed lines are synthetic."""

from __future__ import annotations

import json
import random
import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from kerbside.operators.sifting import cleaned_or_rejected
from kerbside.plans import deliveries, transfer
from kerbside.plans.deliveries import combine_ride_files, ingest_files, ingest_scan
from kerbside.plans.ingest import Summary
from kerbside.session import default_settings
from kerbside.sources.archive import restore_deliveries
from kerbside.sources.files import find_deliveries
from kerbside.sources.formats import csv_cells
from kerbside.sources.line_breaks import join_quoted_lines
from kerbside.sources.reading import read_deliveries, reading_space
from kerbside.sources.tables import Dataset, literal_df
from kerbside.warehouse.store import Warehouse
from tests.records import CSV_HEADER, csv_line
from tests.support import collect_sorted, values

JSON_RECORD = dict(zip(CSV_HEADER.split(","), csv_line("J1").split(",")))


def write(path, *lines: str, end: str = "\n") -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def restored_lines(lines_df, folder) -> list[tuple]:
    rows = []
    for delivery in restore_deliveries(lines_df, str(folder / "restored")):
        content = b"".join(
            Path(p.removeprefix("file:")).read_bytes() for p in delivery.pieces
        )
        lines = content.decode().split("\n")[:-1]
        rows += [(delivery.name, n, line) for n, line in enumerate(lines, start=1)]
    return rows


def test_lines_are_numbered_across_splits(spark, tmp_path):
    for name, count in (("long.csv", 20_000), ("short.csv", 3), ("shorter.csv", 2)):
        write(tmp_path / name, CSV_HEADER, *map(str, range(2, count + 2)))
    records = ({**JSON_RECORD, "Booking ID": n} for n in range(1, 1001))
    write(tmp_path / "long.json", *map(json.dumps, records))
    conf = {
        "spark.sql.files.maxPartitionBytes": "10k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with default_settings(spark, conf), reading_space(spark) as scratch:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        df, _ = read_deliveries(spark, find_deliveries(spark, [tmp_path]), scratch)
        assert df.filter("line_no = bigint(booking_id)").count() == df.count() == 21_005


def test_restored_files_match_archived_lines(spark, awkward_folder, tmp_path):
    lines_df = Dataset(spark, awkward_folder).read("ride_file_lines").drop("line_id")
    assert restored_lines(lines_df, tmp_path) == collect_sorted(lines_df)


def test_restore_handles_unsafe_file_name_and_leaves_missing_header_blank(
    spark, tmp_path
):
    name = "../_*" + "long" * 100
    lines_df = spark.sql(
        "SELECT :name file_name, 2L line_no, 'a\\rb' line_text", {"name": name}
    )
    assert restored_lines(lines_df, tmp_path) == [(name, 1, ""), (name, 2, "a\rb")]


@pytest.mark.parametrize("chunk_lines", [1, 7, 100_000])
def test_joins_quoted_lines_across_chunk_boundaries(spark, chunk_lines):
    cells = [
        "",
        "plain",
        '5" disk',
        '"a,b"',
        '"\n"',
        '"x\r\n\ny"',
        '"""\n"",""\n,"',
        '"a\nb\nc"""',
    ]
    rng = random.Random(2)
    records = [
        *(",".join(rng.choices(cells, k=n % 4)) for n in range(150)),
        '"left\nopen',
    ]
    lines = "\r\n".join(records).split("\n")
    schema = {
        "file_no": "long",
        "file_name": "string",
        "line_no": "long",
        "line_text": "string",
    }
    rows = [
        (file, "a.csv", n, line)
        for file in (0, 1)
        for n, line in enumerate(lines, start=1)
    ]
    actual = collect_sorted(
        join_quoted_lines(literal_df(spark, schema, rows), chunk_lines)
    )
    assert actual == [
        (file, "a.csv", *row) for file in (0, 1) for row in enumerate(records, 1)
    ]


@pytest.mark.parametrize("chunk_lines", [1, 5])
def test_joining_lines_with_malformed_quotes_matches_sequential_parser(
    spark, chunk_lines
):
    open_quote_pattern = re.compile(
        r'(?:(?:"(?:[^"]|"")*"|[^,"][^,]*|),)*"(?:[^"]|"")*'
    )
    rng = random.Random(3)
    lines = ["".join(rng.choices('"",,.é\r', k=n % 7)) for n in range(600)]
    records, in_quotes = [], False
    for line in lines:
        records.append(f"{records.pop()}\n{line}" if in_quotes else line)
        in_quotes = bool(open_quote_pattern.fullmatch('"' * in_quotes + line))
    schema = {
        "file_no": "long",
        "file_name": "string",
        "line_no": "long",
        "line_text": "string",
    }
    lines_df = literal_df(
        spark, schema, ((0, "a.csv", *row) for row in enumerate(lines, 1))
    )
    actual = collect_sorted(
        join_quoted_lines(lines_df, chunk_lines), "line_no", "line_text"
    )
    assert actual == [
        (n, record.removesuffix("\r")) for n, record in enumerate(records, 1)
    ]


def test_multiline_files_are_scanned_once(spark, tmp_path, monkeypatch):
    scanned_files = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        scanned_files.extend(writer._df.inputFiles())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    sources = find_deliveries(
        spark, [write(tmp_path / "a.csv", CSV_HEADER, csv_line('"B\n1"'))]
    )
    with reading_space(spark) as scratch:
        df, _ = read_deliveries(spark, sources, scratch, line_breaks=True)
        assert values(df, "booking_id") == ["B\n1"]
        assert (
            sum(name.endswith(".csv") for name in [*scanned_files, *df.inputFiles()])
            == 1
        )


def test_multiline_edge_cases_stay_intact_across_splits(spark, tmp_path):
    ids = [f"B\n{n % 700}" for n in range(2500)]
    ids[1000:1000] = ["", "long\n" * 9000]
    lines = [csv_line(f'"{booking_id}"') for booking_id in ids]
    write(tmp_path / "a.csv", f'{CSV_HEADER},"Other\nheader"', *lines, end="\r\n")
    write(tmp_path / "b.csv", CSV_HEADER, "", csv_line("B1"), '"left', "open")
    write(tmp_path / "c.csv", CSV_HEADER)
    write(tmp_path / "d.csv", "", CSV_HEADER, csv_line("B2"))
    conf = {
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with default_settings(spark, conf), reading_space(spark) as scratch:
        sources = find_deliveries(spark, [tmp_path])
        records_df, files_df = read_deliveries(
            spark, sources, scratch, line_breaks=True
        )
        assert collect_sorted(
            records_df, "file_no", "line_no", "booking_id", "malformed_line"
        ) == [
            *((0, n, booking_id, None) for n, booking_id in enumerate(ids, start=2)),
            (1, 3, "B1", None),
            (1, 4, None, '"left\nopen'),
        ]
        assert values(files_df.filter("error IS NOT NULL"), "file_name") == [
            sources[3].name
        ]


def test_strips_only_enclosing_quotes(spark):
    cases = {
        '"a\nb",,"","c"': ["a\nb", "", "", "c"],
        '"a,b","c""d"': ["a,b", 'c"d'],
        'a"b",c': ['a"b"', "c"],
        **dict.fromkeys(['"a"b,c', '"a","b']),
    }
    lines_df = literal_df(spark, {"line_text": "string"}, zip(cases))
    assert dict(lines_df.selectExpr("line_text", csv_cells()).collect()) == cases


def test_tracing_reparses_only_duplicates_and_rejects(
    spark, tmp_path, warehouse, monkeypatch
):
    reparsed_lines = []

    def cleaning_spy(records_df, rules):
        reparsed_lines.extend(values(records_df, "line_no"))
        return cleaned_or_rejected(records_df, rules)

    monkeypatch.setattr(deliveries, "cleaned_or_rejected", cleaning_spy)
    lines = [
        csv_line('"B\n1"', 1),
        csv_line('"B\n1"', 2),
        csv_line("B2", -1),
        csv_line("B3", 4),
    ]
    sources = find_deliveries(spark, [write(tmp_path / "a.csv", CSV_HEADER, *lines)])
    traced_df = deliveries.ingest_and_trace(warehouse, sources, line_breaks=True)
    assert collect_sorted(
        traced_df, "line_no", "outcome", "booking_id", "booking_value"
    ) == [
        (2, "loaded", "B\n1", 1),
        (3, "duplicate", "B\n1", 2),
        (4, "rejected", "B2", -1),
        (5, "loaded", "B3", 4),
    ]
    assert reparsed_lines == [3, 4]


def test_multiline_parsing_is_opt_in(tmp_path, warehouse):
    path = write(
        tmp_path / "a.csv", CSV_HEADER, csv_line('"B\n1"'), csv_line("B2"), end="\r\n"
    )
    assert Summary.of(ingest_files(warehouse, [path], line_breaks=True)) == Summary(
        2, 0, 0, 0, 2
    )
    assert values(warehouse.read("bookings"), "booking_id") == ["B\n1", "B2"]
    assert Summary.of(ingest_files(warehouse, [path])).malformed_rows == 1


@pytest.mark.parametrize("one_by_one", [True, False])
def test_every_file_is_loaded_or_reported_as_rejected(tmp_path, warehouse, one_by_one):
    inbox = tmp_path / "inbox"
    hidden_msg = "File is hidden by a name that starts with _ or ."
    errors = {
        "_a.csv": hidden_msg,
        ".a.csv": hidden_msg,
        "a[1].csv": None,
        "{a,b} 5%+*.csv": None,
    }
    paths = [
        write(inbox / name, CSV_HEADER, csv_line(f"B{n}"))
        for n, name in enumerate(errors)
    ]
    paths.append(write(inbox / "empty.csv"))
    write(inbox / "_SUCCESS")
    runs_df = ingest_files(
        warehouse, paths if one_by_one else [inbox], skip_refused=True
    )
    actual = {
        Path(name).name: error
        for name, error in collect_sorted(runs_df, "file_name", "error")
    }
    assert actual == {**errors, "empty.csv": "File is empty"}
    assert values(warehouse.read("bookings"), "booking_id") == ["B2", "B3"]


def test_deduplication_keeps_booking_from_first_listed_file(tmp_path, warehouse):
    paths = [
        write(tmp_path / f"day{n}.csv", CSV_HEADER, csv_line("B1", n)) for n in (2, 10)
    ]
    ingest_files(warehouse, [*paths, tmp_path / "day*.csv"])
    assert values(warehouse.read("stg_rides"), "booking_value") == [2, 10]
    assert values(warehouse.read("bookings"), "booking_value") == [2]


def test_run_is_marked_finished_only_after_transfer(tmp_path, warehouse, monkeypatch):
    path = write(tmp_path / "a.csv", CSV_HEADER, csv_line("B1"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(transfer, "insert_bookings", lambda *_: 1 / 0)
        ingest_files(warehouse, [path])
    assert values(warehouse.read("ingest_runs"), "outcome") == ["failed"]
    ingest_files(warehouse, [path], skip_finished=True)
    sorted_runs = collect_sorted(
        warehouse.read("ingest_runs"), "seconds", "outcome", "loaded_rows"
    )
    assert [run[1:] for run in sorted_runs] == [("failed", 1), ("finished", 1)]
    assert (
        warehouse.read("stg_rides").count() == warehouse.read("bookings").count() == 1
    )


def test_loads_mixed_csv_and_json_directory_into_core_tables(tmp_path, warehouse):
    inbox = tmp_path / "inbox"
    byte_order_mark = "\N{ZERO WIDTH NO-BREAK SPACE}"
    lines = [
        csv_line('"""B1"""', 1),
        "",
        csv_line("B1", 2),
        csv_line("B2", -1),
        'B3,"open',
    ]
    write(inbox / "1 first.CSV", byte_order_mark + CSV_HEADER, *lines, end="\r\n")
    duplicate = {**JSON_RECORD, "Booking ID": "B1"}
    write(
        inbox / "2.json", json.dumps(duplicate), json.dumps({**JSON_RECORD, "Tip": 3})
    )
    write(inbox / "3.txt", "hello")

    runs_df = ingest_files(warehouse, [inbox], skip_refused=True)

    assert Summary.of(runs_df) == Summary(6, 1, 1, 1, 3)
    assert values(runs_df, "error") == [None, None, "File extension .txt not supported"]
    bookings = collect_sorted(warehouse.read("bookings"), "booking_id", "booking_value")
    assert bookings == [("B1", Decimal(1)), ("J1", Decimal(100))]
    rejects = collect_sorted(warehouse.read("stg_rejects"), "line_no", "raw_record")
    assert [line_no for line_no, _ in rejects] == [5, 6]
    assert json.loads(rejects[1][1]) == {
        "line_text": 'B3,"open',
        "reject_reason": "Malformed line",
    }


def test_redelivered_file_is_restaged_unless_skipped(tmp_path, warehouse):
    path = write(tmp_path / "a.csv", CSV_HEADER, csv_line("B1"))
    for skip_finished in (False, False, True):
        ingest_files(warehouse, [path], skip_finished=skip_finished)
    assert warehouse.read("stg_rides").count() == 2
    assert warehouse.read("bookings").count() == 1


@pytest.mark.parametrize(
    ("name", "lines", "message"),
    [
        ("rides.XXX", ["a,b"], "File extension .xxx not supported"),
        ("rides.csv", [], "File is empty"),
        ("_rides.csv", [CSV_HEADER], r"File is hidden.*/_rides\.csv"),
        (
            "rides.csv",
            [CSV_HEADER.replace("Time", "T")],
            r"Missing required columns: \['Time'\]",
        ),
    ],
)
def test_invalid_file_aborts_load(tmp_path, warehouse, name, lines, message):
    valid_path = write(tmp_path / "good.csv", CSV_HEADER, csv_line("B1"))
    with pytest.raises(ValueError, match=message):
        ingest_files(warehouse, [valid_path, write(tmp_path / name, *lines)])
    assert warehouse.read("stg_rides").isEmpty()


def test_ingests_dataframe_from_external_reader(spark, tmp_path, warehouse):
    lines = [csv_line('"B\n1"', 1), csv_line('"B\n1"', 2), csv_line("B2", -1)]
    path = write(tmp_path / "a.csv", CSV_HEADER, *lines)
    runs_df = ingest_scan(warehouse, spark.read.csv(path, header=True, multiLine=True))
    assert Summary.of(runs_df) == Summary(3, 0, 1, 1, 1)
    assert collect_sorted(
        warehouse.read("bookings"), "booking_id", "booking_value"
    ) == [("B\n1", 1)]


def test_missing_file_raises(tmp_path, warehouse):
    with pytest.raises(FileNotFoundError, match="File not found"):
        ingest_files(warehouse, [tmp_path / "absent.csv"])


def test_preserves_raw_text_of_json_values(spark, tables, tmp_path):
    literals = ["1.50", "1E+2", "-0", "true", '[1,{"a":2}]', r'"a\": 1.50"']
    prefix = json.dumps(JSON_RECORD)[:-1]
    lines = [
        f'{prefix}, "Avg VTAT" : {value}}}'
        for value in [*literals, "1.", "NaN", r'"\q"']
    ]
    rows = [
        {"line_id": n, "file_name": "a.json", "line_no": n, "line_text": line}
        for n, line in enumerate(lines, start=1)
    ]
    root = str(tmp_path / "warehouse")
    records_df = combine_ride_files(spark, tables(ride_file_lines=rows), root)
    actual = [text for _, text in collect_sorted(records_df, "line_id", "avg_vtat")]
    assert actual == [*literals[:-1], 'a": 1.50']
    assert values(Warehouse(spark, root).read("malformed_lines"), "line_no") == [
        7,
        8,
        9,
    ]
