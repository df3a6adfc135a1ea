"""Simulate dashboard requests served from cached extracts while new bookings are loaded."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.analytics.dashboard import Filters, figures_tile, get_or_create_extract
from kerbside.functions.moments import utc_now
from kerbside.plans.transfer import insert_bookings
from kerbside.sources.tables import Dataset, union_by_name
from kerbside.warehouse.lookups import COMPLETED, extend_lookups
from kerbside.warehouse.schema import BOOKING_LOOKUPS
from kerbside.warehouse.setup import import_tables, init_warehouse

_RECENT = Filters(date(2024, 7, 1))
_COMPLETED = Filters(statuses=(COMPLETED,))

# (arrival offset in seconds, filters) for each request.
REQUESTS = (
    (0, _RECENT),
    (200, _RECENT),
    (250, _COMPLETED),
    (400, _RECENT),
    (500, _COMPLETED),
)


def dashboard_cached_requests(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    requests: Sequence[tuple[int, Filters]] = REQUESTS,
    load_offset_seconds: int = 100,
) -> DataFrame:
    """Return the ranked tiles for each request, with a flag for extract cache hits.

    Requests are replayed on a simulated clock. At ``load_offset_seconds``, the staged bookings are
    loaded into a copy of the core tables. A request sees them only after the cached extract for
    its filters has expired.
    """
    dataset = Dataset(spark, input_dir)
    required_tables = ["bookings", *(lookup.name for lookup in BOOKING_LOOKUPS)]
    warehouse = import_tables(init_warehouse(spark, root), dataset, required_tables)
    started_at = utc_now()
    loaded = False
    response_dfs = []
    for request_no, (offset_seconds, filters) in enumerate(requests, start=1):
        if offset_seconds >= load_offset_seconds and not loaded:
            with warehouse.transaction() as txn:
                extend_lookups(txn, dataset.read("stg_rides"), BOOKING_LOOKUPS)
                insert_bookings(txn, dataset.read("stg_rides"))
            loaded = True
        with warehouse.transaction() as txn:
            now = started_at + timedelta(seconds=offset_seconds)
            extract, cache_hit = get_or_create_extract(txn, txn.base, filters, now)
        request_cols = {"request_no": F.lit(request_no), "from_cache": F.lit(cache_hit)}
        response_dfs.append(figures_tile(extract).withColumns(request_cols))
    return (
        union_by_name(response_dfs)
        .filter("tile IN ('status_count', 'vehicle_revenue')")
        .select("request_no", "tile", "label", "from_cache", "value", "sort_order")
    )
