"""Parse CSV and JSON Lines deliveries whose headers vary between files.

Spark's CSV reader applies one column order to all files and silently repairs invalid quoting. This
module maps each file's columns by its own headers, for any number of files in a single scan, and
flags malformed lines instead of repairing them. Each line holds one record.

Input rows have the columns ``file_name``, ``line_no`` and ``line_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.fields import (
    ABSENT_FIELDS,
    FIELD_NAMES,
    FIELDS,
    MALFORMED_LINE,
    REQUIRED_FIELDS,
)
from kerbside.functions.text import literal, to_sql_literals, matches, names_where

IS_CSV = "(lower(right(file_name, 4)) = '.csv')"
IS_JSON = "(lower(right(file_name, 5)) = '.json')"
EXTENSIONS = (".csv", ".json")

_IS_HEADER_LINE = f"(line_no = 1 AND {IS_CSV})"
IS_DATA_LINE = f"(line_text != '' AND NOT {_IS_HEADER_LINE})"

# A cell is quoted (with embedded quotes doubled), unquoted or empty.
CSV_CELL = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
# Matches lines where quotes only enclose whole cells with no embedded commas or quotes.
_SIMPLE_QUOTED_LINE = r'(?:[^"]*+(?<![^,])"[^",]*+"(?![^,]))*+[^"]*+'

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Resumes at the end of the previous match and finds the next number after a colon, skipping strings.
_NEXT_JSON_NUMBER = (
    rf'\G((?:{_JSON_STRING}|[^":]++|:(?!\s*+-?\d))*+:\s*+)({_JSON_NUMBER})'
)
_JSON_WRAPPER_SCHEMA = (
    "objects array<map<string,string>>, closed boolean, broken string"
)
_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'broken')"
)


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each line's ``headers``, if any, and an ``is_data`` flag."""
    return _with_json_object(lines_df, f"IF({IS_JSON}, line_text, NULL)").selectExpr(
        "file_name",
        f"IF({_IS_HEADER_LINE}, {csv_cells()}, map_keys(object)) AS headers",
        f"{IS_DATA_LINE} AS is_data",
    )


def inspect_files(headers: DataFrame) -> DataFrame:
    """Return each file's validation error and field positions from ``extract_headers`` output.

    A JSON file's headers are the union of the keys on all its lines, so each line's fields are
    encoded in the ``found`` bitmask and combined per file with a bitwise OR.
    """
    bitmask = " + ".join(
        f"IF(places[{index}] > 0, {1 << index}, 0)" for index in range(len(FIELDS))
    )
    is_missing = {
        field: f"found & {1 << index} = 0" for index, field in enumerate(FIELDS)
    }
    missing_required = names_where(
        (repr(field.header), is_missing[field]) for field in REQUIRED_FIELDS
    )
    return (
        headers.groupBy("file_name", "headers")
        .agg(F.count_if("is_data").alias("data_lines"))
        .transform(_with_field_positions, "headers")
        .groupBy("file_name")
        .agg(
            F.sum("data_lines").alias("data_lines"),
            F.expr(f"bit_or({bitmask}) AS found"),
            F.expr(f"max(IF({IS_CSV}, places, NULL)) AS header_places"),
            F.expr(f"max(IF({IS_CSV}, array_size(headers), NULL)) AS header_count"),
        )
        .selectExpr(
            "*",
            r"lower(regexp_extract(file_name, r'\.[^./]*\z', 0)) AS extension",
            f"array_join({missing_required}, ', ') AS lacking",
        )
        .selectExpr(
            "file_name",
            "extension",
            f"CASE WHEN extension NOT IN ({to_sql_literals(EXTENSIONS)})"
            " THEN 'File extension ' || extension || ' not supported'"
            " WHEN lacking != '' THEN 'Missing required columns: [' || lacking || ']' END AS error",
            "data_lines",
            "header_places",
            "header_count",
            f"{names_where((field.name, is_missing[field]) for field in FIELDS)} AS {ABSENT_FIELDS}",
        )
    )


def split_csv(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines into ``cells``. ``places`` is null, as positions come from the header."""
    return lines_df.selectExpr(
        "*", f"{csv_cells()} AS cells", "CAST(NULL AS ARRAY<INT>) AS places"
    )


def split_json(lines_df: DataFrame) -> DataFrame:
    """Parse JSON lines into ``headers``, ``cells`` and ``places`` in a single pass."""
    # Quote numbers first to preserve their formatting; Spark would otherwise turn 1.50 into 1.5.
    numbers_quoted = f"""regexp_replace(line_text, r'{_NEXT_JSON_NUMBER}', '$1"$2"')"""
    return (
        _with_json_object(lines_df, numbers_quoted)
        .selectExpr(
            "* EXCEPT (object)",
            "map_keys(object) AS headers",
            f"{_json_cells()} AS cells",
        )
        .transform(_with_field_positions, "headers")
    )


def to_records(parsed_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Map parsed lines of valid files to the 21 fields, keeping bad lines in ``MALFORMED_LINE``."""
    passthrough_cols = [
        c for c in parsed_df.columns if c not in ("line_text", "cells", "places")
    ]
    return (
        parsed_df.join(files_df.filter("error IS NULL"), "file_name")
        .withColumn("places", F.coalesce("header_places", "places"))
        .selectExpr(
            *passthrough_cols,
            ABSENT_FIELDS,
            f"IF(cells IS NULL OR size(cells) > header_count, line_text, NULL) {MALFORMED_LINE}",
            *(
                f"get(cells, places[{i}] - 1) AS {name}"
                for i, name in enumerate(FIELD_NAMES)
            ),
        )
    )


def csv_cells() -> str:
    """Build SQL that splits ``line_text`` into unquoted cells, or null if empty or malformed."""
    unquoted = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    return f"""
        CASE WHEN line_text = '' THEN NULL
             WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
             WHEN {matches("line_text", _SIMPLE_QUOTED_LINE)}
             THEN split(replace(line_text, '"', ''), ',')
             WHEN {matches("line_text", f"(?:{CSV_CELL},)*+{CSV_CELL}")}
             THEN transform(regexp_extract_all(line_text || ',', r'({CSV_CELL}),'),
                            cell -> IF(startswith(cell, '"'), {unquoted}, cell))
        END"""


def _with_field_positions(rows: DataFrame, headers: str) -> DataFrame:
    """Add ``places``: each field's 1-based position in ``headers``, or 0 if it is missing."""
    positions = ", ".join(
        f"int(array_position(folded, {literal(field.header.lower())}))"
        for field in FIELDS
    )
    return (
        rows.selectExpr("*", f"transform({headers}, header -> lower(header)) AS folded")
        .selectExpr("*", f"IF(folded IS NULL, NULL, array({positions})) AS places")
        .drop("folded")
    )


def _json_cells() -> str:
    """Build SQL for the values of ``object``, reparsing nested ones without quoted numbers."""
    is_nested = "(startswith(cell, '{') OR startswith(cell, '['))"
    return f"""
        IF(exists(map_values(object), cell -> {is_nested}),
           zip_with(map_values(object), map_values({_parse_wrapped_json("line_text")}.objects[0]),
                    (cell, plain) -> IF({is_nested}, plain, cell)),
           map_values(object))"""


def _parse_wrapped_json(line_expr: str) -> str:
    """Build SQL that parses a line in a wrapper object, as ``from_json`` ignores trailing text."""
    wrapped = f"""'{{"objects":[' || {line_expr} || '],"closed":true}}'"""
    return f"from_json({wrapped}, '{_JSON_WRAPPER_SCHEMA}', {_JSON_OPTIONS})"


def _with_json_object(lines_df: DataFrame, line_expr: str) -> DataFrame:
    """Add ``object``: the JSON line parsed as a map, or null unless it is exactly one object."""
    is_single_object = (
        "frame.broken IS NULL AND frame.closed AND size(frame.objects) = 1"
    )
    return (
        lines_df.selectExpr("*", f"{_parse_wrapped_json(line_expr)} AS frame")
        .selectExpr("*", f"IF({is_single_object}, frame.objects[0], NULL) AS object")
        .drop("frame")
    )
