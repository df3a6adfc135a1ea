"""Convert raw source fields into typed, standardized values.

Cleaning has two steps. ``parse_fields`` normalizes missing values to null and parses each number
once; the validation rules and the cleaned columns are then both derived from its output.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from kerbside.fields import FIELDS_BY_NAME, FIELDS, Field, FieldKind
from kerbside.functions import text
from kerbside.session import limit_codegen_method_size

_NUMERIC_KINDS = (FieldKind.NUMBER, FieldKind.INTEGER, FieldKind.FLAG)
_TEXT_PARSERS = {
    FieldKind.ID: text.identifier,
    FieldKind.LABEL: text.label,
    FieldKind.TEXT: text.trimmed,
    FieldKind.DATE: text.calendar_date,
    FieldKind.TIME: text.clock_time,
}


def rename_headers_to_fields(
    records: DataFrame, fields: Iterable[Field] = FIELDS
) -> DataFrame:
    """Rename columns that match a field's header or name, ignoring case, to the field name."""
    name_by_alias = {
        alias.lower(): field.name
        for field in fields
        for alias in (field.name, field.header)
    }
    renamed_columns = [
        name_by_alias.get(column.lower(), column) for column in records.columns
    ]
    return (
        records
        if renamed_columns == records.columns
        else records.toDF(*renamed_columns)
    )


def numeric_column_name(name: str) -> str:
    """Return the name of the column where ``parse_fields`` stores a field's numeric value."""
    return f"{name}__number"


def parse_fields(records: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Cast fields to raw strings and parse numeric ones. Missing values and columns become null."""
    limit_codegen_method_size(records.sparkSession)
    input_columns = records.columns
    names = [field.name for field in fields]
    passthrough_columns = [
        _quote_identifier(column) for column in input_columns if column not in names
    ]
    text_exprs = [
        (
            f"{text.null_if_missing(f'CAST({name} AS STRING)')} AS {name}"
            if name in input_columns
            else f"CAST(NULL AS STRING) AS {name}"
        )
        for name in names
    ]
    numeric_names = [field.name for field in fields if field.kind in _NUMERIC_KINDS]
    numeric_text_exprs = [
        f"{text.extract_numeric_text(name)} AS {_numeric_text_column_name(name)}"
        for name in numeric_names
    ]
    numeric_exprs = [
        f"{text.parse_double(text.extract_numeric_text(name))} AS {numeric_column_name(name)}"
        for name in numeric_names
    ]
    return records.selectExpr(
        *passthrough_columns, *text_exprs, *numeric_text_exprs, *numeric_exprs
    )


def cleaned_value_sql(field: Field) -> str:
    """Return SQL that cleans a field of ``parse_fields`` output. Unparseable text yields null."""
    numeric_column = numeric_column_name(field.name)
    if field.kind is FieldKind.NUMBER:
        return numeric_column
    if field.kind is FieldKind.INTEGER:
        return f"try_cast({_numeric_text_column_name(field.name)} AS BIGINT)"
    if field.kind is FieldKind.FLAG:
        return f"coalesce(CAST({numeric_column} AS INT), 0)"
    return _TEXT_PARSERS[field.kind](field.name)


def staged_value_sql(field: Field) -> str:
    """Like ``cleaned_value_sql``, but round numbers to two decimals, as stored in staging."""
    if field.kind is FieldKind.NUMBER:
        return text.parse_amount(
            _numeric_text_column_name(field.name), numeric_column_name(field.name)
        )
    return cleaned_value_sql(field)


def clean(
    records: DataFrame,
    names: Iterable[str] = tuple(FIELDS_BY_NAME),
    keep: Iterable[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns followed by the cleaned fields in ``names``, for every record."""
    fields = [FIELDS_BY_NAME[name] for name in names]
    cleaned_exprs = [f"{cleaned_value_sql(field)} AS {field.name}" for field in fields]
    return parse_fields(rename_headers_to_fields(records), fields).selectExpr(
        *map(_quote_identifier, keep), *cleaned_exprs
    )


def _numeric_text_column_name(name: str) -> str:
    return f"{name}__numeral"


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
