"""Read input tables from a folder with one Parquet file or subfolder per table."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.fields import FIELD_NAMES

Columns = Mapping[str, str]

INPUT_COLUMNS: dict[str, Columns] = {
    "raw_rides": {
        "row_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(FIELD_NAMES, "string"),
    },
    "ride_file_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "stg_rides": {
        **dict.fromkeys(FIELD_NAMES, "string"),
        "booking_date": "date",
        "avg_vtat": "decimal(10,2)",
        "avg_ctat": "decimal(10,2)",
        "cancelled_rides_by_customer": "decimal(10,2)",
        "cancelled_rides_by_driver": "decimal(10,2)",
        "incomplete_rides": "decimal(10,2)",
        "booking_value": "decimal(12,2)",
        "ride_distance": "decimal(10,2)",
        "driver_ratings": "decimal(3,2)",
        "customer_rating": "decimal(3,2)",
        "ingestion_ts": "timestamp_ntz",
    },
    "bookings": {
        "booking_id": "string",
        "booking_date": "date",
        "booking_time": "string",
        "status_id": "bigint",
        "customer_id": "string",
        "vehicle_type_id": "bigint",
        "pickup_location_id": "bigint",
        "drop_location_id": "bigint",
        "avg_vtat": "decimal(6,2)",
        "avg_ctat": "decimal(6,2)",
        "booking_value": "decimal(10,2)",
        "ride_distance": "decimal(6,2)",
        "driver_rating": "decimal(3,2)",
        "customer_rating": "decimal(3,2)",
        "payment_method_id": "bigint",
    },
    "cancellations": {
        "booking_id": "string",
        "cancelled_by": "string",
        "reason_id": "bigint",
    },
    "incomplete_rides": {"booking_id": "string", "reason_id": "bigint"},
    "booking_statuses": {"status_id": "bigint", "status_name": "string"},
    "vehicle_types": {"vehicle_type_id": "bigint", "vehicle_type_name": "string"},
    "payment_methods": {"payment_method_id": "bigint", "method_name": "string"},
    "locations": {"location_id": "bigint", "location_name": "string"},
    "ride_reasons": {
        "reason_id": "bigint",
        "reason_kind": "string",
        "reason_description": "string",
    },
    "log_records": {
        "log_id": "bigint",
        "asctime": "timestamp_ntz",
        "levelno": "int",
        "levelname": "string",
        "module": "string",
        "lineno": "int",
        "message": "string",
        "created_at": "timestamp_ntz",
    },
}

_REASON_KINDS = {
    "cancellation_reasons": "cancellation",
    "incomplete_reasons": "incomplete",
}


class Tables(Protocol):
    """Interface for reading tables by name, such as a ``Dataset`` or a warehouse snapshot."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""

    def read_months(self, name: str, start: date | None, end: date | None) -> DataFrame:
        """Like ``read``, but months before ``start`` and after ``end`` may be pruned."""


class Dataset:
    """Input tables under a root folder, each stored at ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a stored table."""
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a stored table or one of the three core tables derived from the stored ones."""
        if name in _REASON_KINDS:
            kind_filter = F.col("reason_kind") == _REASON_KINDS[name]
            return self.read("ride_reasons").filter(kind_filter).drop("reason_kind")
        if name == "customers":
            return self.read("bookings").select("customer_id").dropna().distinct()
        return self.spark.read.schema(to_ddl(INPUT_COLUMNS[name])).parquet(
            self.path(name)
        )

    def read_months(self, name: str, start: date | None, end: date | None) -> DataFrame:
        """Read the full table, since input tables are not partitioned by month."""
        return self.read(name)

    def read_for_parsing(self, name: str) -> DataFrame:
        """Read only the columns present in the files, to distinguish missing from null columns."""
        stored_cols = self.spark.read.parquet(self.path(name)).columns
        return self.read(name).drop(*(set(INPUT_COLUMNS[name]) - set(stored_cols)))


def to_ddl(schema: Columns) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns and filling missing ones with null."""
    input_cols = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in input_cols else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


def literal_df(
    spark: SparkSession, schema: Columns, rows: Iterable[Iterable]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without starting a Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))
