"""Read deliveries as numbered records, parsing each line once regardless of input splits.

Each task assigns sequential IDs to the lines it reads. Per-split statistics then convert these IDs
to line numbers without a sort and provide the first line of each file.

CSV files are scanned in place twice: once for the statistics, without parsing, and once for the
records. A JSON file's headers are only known after all its lines are parsed, so the parsed lines
are materialized in scratch space and the statistics read just a few narrow columns. Multiline CSV
files are also materialized, as chunks of lines, so they too are scanned only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.session import default_settings
from kerbside.sources.files import Delivery, file_extension
from kerbside.sources.formats import (
    IS_DATA_LINE,
    csv_cells,
    inspect_files,
    to_records,
    split_csv,
    split_json,
)
from kerbside.sources.line_breaks import concat_lines, join_quoted_lines
from kerbside.sources.storage import Scratch, escaped
from kerbside.sources.tables import literal_df, empty_df, union_by_name

_FILE_SCHEMA = {"file_no": "bigint", "file_name": "string"}
_LINE_SCHEMA = {**_FILE_SCHEMA, "line_no": "bigint", "line_text": "string"}
_SPLIT_LINE_SCHEMA = {**_LINE_SCHEMA, "cells": "array<string>", "places": "array<int>"}
_HEADERS_SCHEMA = {"file_name": "string", "headers": "array<string>"}
# Spark reads thousands of rows per batch regardless of their size, but never across row groups.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "16"}


@dataclass(frozen=True)
class DeliveredLines:
    """Numbered data lines (unparsed CSV and parsed JSON) with per-file metadata."""

    csv: DataFrame
    json: DataFrame
    files: DataFrame

    def records(self) -> DataFrame:
        """Return the records from valid files."""
        parsed_df = union_by_name(
            df.select(*_SPLIT_LINE_SCHEMA) for df in (split_csv(self.csv), self.json)
        )
        return to_records(parsed_df, self.files)

    def without(self, exclude_df: DataFrame) -> DeliveredLines:
        """Drop lines that match a row of ``exclude_df`` on ``file_name`` and ``line_no``."""
        # Put line_no first because file names with a common prefix are slow to sort.
        join_keys = ["line_no", "file_name"]
        # Force a sort-merge join: keys are so small on disk that Spark would broadcast millions.
        keys_df = exclude_df.select(join_keys).hint("merge")
        csv_df, json_df = (
            df.join(keys_df, join_keys, "left_anti") for df in (self.csv, self.json)
        )
        return DeliveredLines(csv_df, json_df, self.files)


@contextmanager
def reading_space(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch space and keep input splits stable in the block, even if executors are lost."""
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, split_conf), Scratch(spark, "reading") as scratch:
        yield scratch


def read_deliveries(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    scratch: Scratch,
    line_breaks: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the records from valid deliveries, and each delivery's ``file_name`` and ``error``.

    Both DataFrames are only usable inside the ``reading_space`` block that provided ``scratch``.
    """
    lines = read_lines(spark, deliveries, scratch, line_breaks)
    return lines.records(), lines.files


def read_lines(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    scratch: Scratch,
    line_breaks: bool = False,
) -> DeliveredLines:
    """Like ``read_deliveries``, but allow filtering lines before they are converted to records."""

    def filter_by_extension(extension: str) -> dict[int, Delivery]:
        valid = (
            (i, delivery) for i, delivery in enumerate(deliveries) if not delivery.error
        )
        return {
            i: delivery
            for i, delivery in valid
            if file_extension(delivery.name) == extension
        }

    csv_df = empty_df(spark, _LINE_SCHEMA)
    json_df = empty_df(spark, _SPLIT_LINE_SCHEMA)
    csv_headers_df = json_headers_df = empty_df(spark, _HEADERS_SCHEMA)
    if csv_files := filter_by_extension(".csv"):
        csv_df, csv_headers_df = _read_csv(spark, csv_files, scratch, line_breaks)
    if json_files := filter_by_extension(".json"):
        json_df, json_headers_df = _read_json(spark, json_files, scratch)
    headers_df = union_by_name([csv_headers_df, json_headers_df])

    errors = [(delivery.name, delivery.error) for delivery in deliveries]
    listing_df = literal_df(spark, {"file_name": "string", "fault": "string"}, errors)
    files_df = inspect_files(
        union_by_name([headers_df, listing_df]).withColumn("is_data", F.lit(False))
    )
    files_df = files_df.join(listing_df, "file_name").withColumn(
        "error", F.coalesce("fault", "error")
    )
    return DeliveredLines(csv_df, json_df, scratch.materialize(files_df))


def with_line_numbers(scan_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``file_name`` and a per-file ``line_no`` to any file scan.

    The scan is materialized first, as the rows it returns may depend on the columns selected.
    """
    df = scratch.materialize(_with_split_position(scan_df))
    splits_df = _split_stats(df).selectExpr(
        "*", "piece file_name", "0L file_no", "0 piece_no"
    )
    return _assign_line_numbers(df, scratch.materialize(_with_line_offsets(splits_df)))


def _read_csv(
    spark: SparkSession,
    deliveries: Mapping[int, Delivery],
    scratch: Scratch,
    line_breaks: bool,
) -> tuple[DataFrame, DataFrame]:
    def compute_split_offsets(df: DataFrame, *agg_exprs: str) -> DataFrame:
        splits_df = _split_stats(df, *agg_exprs).join(
            _delivery_paths(spark, deliveries), "piece"
        )
        return scratch.materialize(_with_line_offsets(splits_df))

    scan_df = _scan(spark, deliveries, "\n" if line_breaks else None)
    if line_breaks:
        with Scratch(spark, "chunks") as chunk_scratch:
            chunks_df = _materialize_chunks(scan_df, chunk_scratch)
            chunks_df = _assign_line_numbers(
                chunks_df, compute_split_offsets(chunks_df)
            )
            lines_df = scratch.materialize(
                join_quoted_lines(chunks_df, chunk_lines=1, scratch=chunk_scratch)
            )
        first_lines_df = lines_df.filter("line_no = 1")
    else:
        splits_df = compute_split_offsets(
            scan_df, "min_by(line_text, serial) AS line_text"
        )
        lines_df = _assign_line_numbers(scan_df, splits_df)
        first_lines_df = splits_df.filter("last + shift = lines")
    headers_df = first_lines_df.selectExpr("file_name", f"{csv_cells()} AS headers")
    return lines_df.filter(IS_DATA_LINE), headers_df


def _read_json(
    spark: SparkSession, deliveries: Mapping[int, Delivery], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    unparsed_text = F.expr("IF(cells IS NULL, line_text, NULL)")
    parsed_df = split_json(_scan(spark, deliveries)).withColumn(
        "line_text", unparsed_text
    )
    parsed_df = scratch.materialize(parsed_df)
    splits_df = _with_line_offsets(
        _split_stats(parsed_df).join(_delivery_paths(spark, deliveries), "piece")
    )
    lines_df = _assign_line_numbers(parsed_df, scratch.materialize(splits_df)).filter(
        "NOT line_text <=> ''"
    )
    return lines_df, lines_df.select(*_HEADERS_SCHEMA)


def _scan(
    spark: SparkSession, deliveries: Mapping[int, Delivery], line_sep: str | None = None
) -> DataFrame:
    paths_by_sep: dict[str | None, list[str]] = {}
    for delivery in deliveries.values():
        paths_by_sep.setdefault(line_sep or delivery.line_end, []).extend(
            map(escaped, delivery.pieces)
        )
    scans = (
        _with_split_position(spark.read.text(paths, lineSep=sep))
        for sep, paths in paths_by_sep.items()
    )
    return union_by_name(scans).withColumnRenamed("value", "line_text")


def _materialize_chunks(scan_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize ``scan_df`` with one row per chunk of consecutive lines within a split."""
    chunks_df = concat_lines(scan_df, "serial")
    path = scratch.new_path()
    chunks_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return scan_df.sparkSession.read.schema(chunks_df.schema).parquet(path)


def _delivery_paths(
    spark: SparkSession, deliveries: Mapping[int, Delivery]
) -> DataFrame:
    rows = (
        (file_no, delivery.name, part_no, path)
        for file_no, delivery in deliveries.items()
        for part_no, path in enumerate(delivery.pieces)
    )
    return literal_df(
        spark, {**_FILE_SCHEMA, "piece_no": "int", "piece": "string"}, rows
    )


def _with_split_position(scan_df: DataFrame) -> DataFrame:
    """Add the split's ``start``, a ``split`` hash including the partition, and a ``serial`` ID."""
    return scan_df.selectExpr(
        "*",
        "(_metadata.file_path AS uri, _metadata.file_block_start AS block) AS start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start, spark_partition_id()) AS split",
        "monotonically_increasing_id() AS serial",
    )


def _split_stats(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return each split's file path, block offset, line count and last ``serial`` ID."""
    # Including collect_set makes Spark use hash instead of sort aggregation for string values.
    agg_exprs += (
        "collect_set(start)[0] AS start",
        "count(*) AS lines",
        "max(serial) AS last",
    )
    splits_df = df.groupBy("split").agg(*map(F.expr, agg_exprs))
    return splits_df.selectExpr(
        "*", "url_decode(replace(start.uri, '+', '%2B')) piece", "start.block"
    )


def _with_line_offsets(splits_df: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file_name").orderBy("piece_no", "block")
    return splits_df.withColumn(
        "shift", F.sum("lines").over(file_window) - F.col("last")
    )


def _assign_line_numbers(df: DataFrame, splits_df: DataFrame) -> DataFrame:
    name_expr = "coalesce(file_name, raise_error('A file changed while it was read')) AS file_name"
    return df.join(
        splits_df.select("split", "shift", *_FILE_SCHEMA), "split", "left"
    ).selectExpr(
        "* EXCEPT (start, split, serial, shift, file_name)",
        name_expr,
        "serial + shift AS line_no",
    )
