"""Run the five standard analyses concurrently, so that one failure does not stop the others."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.analytics import bookings, cancellations, incomplete, metrics, revenue
from kerbside.analytics.sums import aggregate_bookings
from kerbside.functions.moments import utc_now
from kerbside.session import run_concurrently
from kerbside.sources.storage import Scratch
from kerbside.sources.tables import (
    Tables,
    conform_to_schema,
    literal_df,
    empty_df,
    union_by_name,
)
from kerbside.warehouse.store import Source, Table, Warehouse, open_tables

logger = logging.getLogger(__name__)

Report = Callable[[SparkSession, Source], DataFrame]


@dataclass(frozen=True)
class Analysis:
    """A group of reports that are refreshed together, keyed by result table name."""

    name: str
    reports: Mapping[str, Report]

    @classmethod
    def of(cls, name: str, *reports: Report) -> Analysis:
        """Create an analysis whose result tables are named after the report functions."""
        return cls(name, {report.__name__: report for report in reports})


ANALYSES = (
    Analysis.of(
        "bookings", bookings.booking_totals, bookings.booking_status_distribution
    ),
    Analysis.of(
        "revenue",
        revenue.revenue_totals,
        revenue.revenue_by_month,
        revenue.revenue_by_vehicle_type,
        revenue.top_pickup_locations,
    ),
    Analysis.of(
        "cancellations",
        cancellations.cancellation_totals,
        cancellations.cancellation_reason_shares,
    ),
    Analysis.of("incomplete_rides", incomplete.incomplete_totals),
    Analysis.of(
        "correlations",
        metrics.metric_correlations,
        metrics.metric_correlations_by_vehicle,
        bookings.distance_buckets,
    ),
)

# Reports that accept precomputed aggregates through ``sums`` to avoid scanning the bookings table.
_PREAGGREGATED_REPORTS = (
    bookings.booking_totals,
    bookings.booking_status_distribution,
    bookings.distance_buckets,
    revenue.revenue_totals,
    revenue.revenue_by_month,
    revenue.revenue_by_vehicle_type,
    revenue.top_pickup_locations,
)

ANALYSIS_RUNS = Table(
    "analysis_runs",
    {
        "analysis": "string",
        "succeeded": "boolean",
        "error": "string",
        "started_at": "timestamp_ntz",
        "seconds": "double",
    },
)

_SUMMARY_METRIC_TYPES = {
    "total_bookings": "bigint",
    "total_revenue": "double",
    "total_cancellations": "bigint",
    "avg_completed_value": "double",
    "estimated_lost_revenue": "double",
    "total_incomplete": "bigint",
    "incomplete_cost": "double",
    "avg_incomplete_value": "double",
    "value_distance_correlation": "double",
}


def run_analyses(
    core: Tables, results: Warehouse, analyses: Sequence[Analysis] = ANALYSES
) -> list[str]:
    """Overwrite the result tables, record each run and return the names of failed analyses.

    A failed analysis leaves all of its previous results unchanged.
    """
    with _materialize_shared_aggregates(core, analyses) as sums:
        run_records = run_concurrently(
            core.spark,
            [partial(_run_one, core, sums, results, analysis) for analysis in analyses],
        )
    with results.transaction() as txn:
        txn.create(ANALYSIS_RUNS)
        runs_df = literal_df(core.spark, ANALYSIS_RUNS.columns, run_records)
        txn.append(ANALYSIS_RUNS.name, runs_df)
    failed = [name for name, succeeded, *_ in run_records if not succeeded]
    if failed:
        logger.warning("Failed analyses: %s", ", ".join(failed))
    return failed


def refreshed_tables(
    failed: Sequence[str], analyses: Sequence[Analysis] = ANALYSES
) -> list[str]:
    """Return the result table names of the successful analyses."""
    return [
        table
        for analysis in analyses
        if analysis.name not in failed
        for table in analysis.reports
    ]


def analytics_suite(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    analyses: Sequence[Analysis] = ANALYSES,
) -> DataFrame:
    """Run the analyses and return one row of summary metrics, with nulls for failed analyses."""
    results = Warehouse(spark, root)
    failed = run_analyses(open_tables(spark, source), results, analyses)
    snapshot = results.current()
    refreshed = refreshed_tables(failed, analyses)
    metric_dfs = [
        snapshot.read(table) for table in refreshed if table.endswith("_totals")
    ]
    if "metric_correlations" in refreshed:
        metric_dfs.append(
            snapshot.read("metric_correlations")
            .filter("metric_a = 'booking_value' AND metric_b = 'ride_distance'")
            .selectExpr("correlation AS value_distance_correlation")
        )
    return conform_to_schema(
        union_by_name([empty_df(spark, _SUMMARY_METRIC_TYPES), *metric_dfs]),
        _SUMMARY_METRIC_TYPES,
    ).agg(
        *(F.max(name).alias(name) for name in _SUMMARY_METRIC_TYPES),
        F.lit(len(failed)).alias("failed_analyses"),
    )


@contextmanager
def _materialize_shared_aggregates(
    core: Tables, analyses: Sequence[Analysis]
) -> Iterator[DataFrame | None]:
    """Materialize ``aggregate_bookings`` until the context exits, if multiple reports can use it.

    A failure here is not fatal: each report falls back to reading the bookings table.
    """
    consumer_count = sum(
        report in _PREAGGREGATED_REPORTS
        for analysis in analyses
        for report in analysis.reports.values()
    )
    with ExitStack() as stack:
        sums = None
        if consumer_count > 1:
            try:
                scratch = stack.enter_context(Scratch(core.spark, "sums"))
                sums = scratch.materialize(aggregate_bookings(core))
            except Exception as error:
                logger.warning("The reports cannot share their sums: %s", error)
        yield sums


def _run_one(
    core: Tables, sums: DataFrame | None, results: Warehouse, analysis: Analysis
) -> tuple:
    started_at = utc_now()
    timer_start = time.monotonic()
    error_message = None
    try:
        with results.transaction() as txn:

            def refresh_table(table: str) -> None:
                report = analysis.reports[table]
                report_kwargs = (
                    {"sums": sums} if report in _PREAGGREGATED_REPORTS else {}
                )
                txn.save(table, report(core.spark, core, **report_kwargs))

            run_concurrently(
                core.spark,
                [partial(refresh_table, table) for table in analysis.reports],
            )
        logger.info("Analysis %s refreshed", analysis.name)
    except Exception as error:
        logger.exception("Analysis %s failed", analysis.name)
        error_message = f"{type(error).__name__}: {error}"
    return (
        analysis.name,
        error_message is None,
        error_message,
        started_at,
        time.monotonic() - timer_start,
    )
