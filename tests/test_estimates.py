"""Check PageRank, fuzzy matching and sketches against exact results and stated error bounds."""

from __future__ import annotations

import bisect
import itertools
from collections import Counter

import pytest

from kerbside.analytics.approximate import (
    approx_distinct_customers,
    approx_metric_quantiles,
)
from kerbside.analytics.locations import location_flow_rank, location_name_variants
from tests.brute_force import groups_of, within_one_edit, page_rank
from tests.support import run_sql, sample_folder, collect_sorted


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return sample_folder("sf0.1") if request.param == "sample" else awkward_folder


def test_flow_ranks_match_exact_pagerank(spark, folder):
    edges = run_sql(
        folder,
        """SELECT pickup_location_id, drop_location_id, 1 FROM (${named_bookings})
           WHERE completed AND pickup_name <> drop_name""",
    )
    locations = sorted(
        run_sql(folder, "SELECT location_id, location_name FROM locations")
    )
    scores = page_rank([node_id for node_id, _ in locations], edges, 0.85)
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    assert collect_sorted(location_flow_rank(spark, folder)) == [
        (
            node_id,
            name,
            out_degree[node_id],
            in_degree[node_id],
            pytest.approx(score, rel=1e-9),
        )
        for (node_id, name), score in zip(locations, scores)
    ]


def variants_by_brute_force(folder: str) -> list[tuple]:
    known_names = {
        name for (name,) in run_sql(folder, "SELECT location_name FROM locations")
    }
    staged = run_sql(
        folder, "SELECT unnest([pickup_location, drop_location]) FROM stg_rides"
    )
    counts = Counter(name for (name,) in staged)
    names = [name for name in {*known_names, *counts} if name and len(name) >= 6]
    pairs = itertools.combinations(names, 2)
    return sorted(
        (
            name,
            max(group, key=counts.__getitem__),
            len(group),
            counts[name],
            name in known_names,
        )
        for group in groups_of(
            (a, b) for a, b in pairs if within_one_edit(a.lower(), b.lower())
        )
        for name in group
    )


def test_name_variants_match_brute_force(spark, folder):
    assert collect_sorted(
        location_name_variants(spark, folder)
    ) == variants_by_brute_force(folder)


def test_name_variants_allow_one_edit_at_any_position_but_no_transposition(
    spark, tables
):
    # Synthetic misspellings.
    names = ["abcdef", "abdcef", "xabcdef", "ABCDEF\U0001f695", "1:2345", "11:234"]
    names += ["z" * 3000 + suffix for suffix in ("a", "b", "cd")]
    names += ["é" * 6, "e" * 6, "short", "shorts", "CASING", "casing"]
    rows = [{"location_id": n, "location_name": name} for n, name in enumerate(names)]
    folder = tables(locations=rows)
    actual = collect_sorted(location_name_variants(spark, folder))
    assert actual == variants_by_brute_force(folder) and len(actual) == 7


def test_approx_distinct_customers_is_within_tolerance(spark, folder):
    exact_counts = run_sql(
        folder,
        """SELECT DISTINCT vehicle_type_name, month, count(*) OVER one,
                  count(DISTINCT customer_id) OVER one, count(DISTINCT customer_id) OVER three
           FROM (SELECT *, date_trunc('month', booking_date)::DATE AS month FROM bookings)
           JOIN vehicle_types USING (vehicle_type_id)
           WHERE month IS NOT NULL AND customer_id IS NOT NULL
           WINDOW one AS (PARTITION BY vehicle_type_name, month),
                  three AS (PARTITION BY vehicle_type_name ORDER BY month
                            RANGE INTERVAL 2 MONTHS PRECEDING)""",
    )
    assert collect_sorted(approx_distinct_customers(spark, folder)) == [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in sorted(exact_counts)
    ]


def test_approx_distinct_customers_ignores_duplicates_and_row_order(spark, tables):
    bookings = [
        (month, customer)
        for month in (1, 2, 3, 4)
        for customer in range(month**3 * 150)
    ]
    estimates = []
    for input_bookings in (bookings, [*reversed(bookings), *bookings[::7]]):
        rows = [
            {
                "booking_date": f"2024-0{month}-01",
                "customer_id": customer,
                "vehicle_type_id": 1,
            }
            for month, customer in input_bookings
        ]
        vehicle_types = [{"vehicle_type_id": 1, "vehicle_type_name": "Trike"}]
        folder = tables(bookings=rows, vehicle_types=vehicle_types)
        estimates.append(
            collect_sorted(
                approx_distinct_customers(spark, folder).drop("booking_count")
            )
        )
    assert estimates[0] == estimates[1]


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    metric_rows = run_sql(
        folder,
        """SELECT vehicle_type_name, metric, list(value ORDER BY value)
           FROM (UNPIVOT bookings ON booking_value, ride_distance, avg_vtat, avg_ctat
                 INTO NAME metric VALUE value)
           JOIN vehicle_types USING (vehicle_type_id)
           GROUP BY ALL""",
    )
    values_by_group = {
        (vehicle, metric): values for vehicle, metric, values in metric_rows
    }
    estimates = collect_sorted(approx_metric_quantiles(spark, folder))
    assert len(estimates) == 5 * len(values_by_group)
    for vehicle, metric, percentile, count, estimate in estimates:
        values = values_by_group[vehicle, metric]
        lo_rank = bisect.bisect_left(values, estimate) + 1
        hi_rank = bisect.bisect(values, estimate)
        rank_tolerance = count / 1000 + 1
        assert count == len(values) and lo_rank <= hi_rank
        assert (
            lo_rank - rank_tolerance
            <= count * percentile / 100
            <= hi_rank + rank_tolerance
        )


@pytest.mark.parametrize(
    "query",
    [
        location_flow_rank,
        location_name_variants,
        approx_distinct_customers,
        approx_metric_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()
