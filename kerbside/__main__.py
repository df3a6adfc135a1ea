"""Command line: ``python -m kerbside --warehouse FOLDER [--file PATH ...] [--analyze]``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from functools import partial

from kerbside.analytics.suite import refreshed_tables
from kerbside.plans.application import run
from kerbside.plans.deliveries import ingest_files
from kerbside.session import build_session
from kerbside.warehouse.setup import init_warehouse
from kerbside.warehouse.store import Warehouse

MAX_DISPLAY_ROWS = 25
MAX_DISPLAY_CHARS = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run the application and return the exit code: 0 for success, 1 for failure."""
    args = _parser().parse_args(argv)
    logging.basicConfig()
    spark = build_session(args.master, {"spark.log.level": "ERROR"})
    warehouse = init_warehouse(spark, args.warehouse)
    ingest = partial(
        ingest_files,
        paths=args.file,
        skip_refused=args.skip_refused,
        skip_finished=args.skip_finished,
        line_breaks=args.line_breaks,
    )
    result = run(warehouse, ingest if args.file else None, args.analyze)
    if args.analyze and result.error is None:
        _show_reports(warehouse, result.failed_analyses)
    return 0 if result.succeeded else 1


def _show_reports(warehouse: Warehouse, failed_analyses: Sequence[str]) -> None:
    for table in refreshed_tables(failed_analyses):
        print(table)
        warehouse.read(table).show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_CHARS)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kerbside", description="Ingest and analyse ride bookings."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--file", nargs="+", help="CSV or JSON-lines files, folders or patterns"
    )
    parser.add_argument(
        "--analyze", action="store_true", help="refresh and show the reports"
    )
    parser.add_argument(
        "--skip-refused", action="store_true", help="go on past unusable files"
    )
    parser.add_argument(
        "--skip-finished", action="store_true", help="leave out loaded files"
    )
    parser.add_argument(
        "--line-breaks", action="store_true", help="let quoted fields span lines"
    )
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    return parser


if __name__ == "__main__":
    sys.exit(main())
