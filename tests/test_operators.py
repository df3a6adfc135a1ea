"""Test the generic operators against brute-force results, with nulls and hot keys."""

from __future__ import annotations

import itertools
import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbside.operators.batches import assign_batch_number
from kerbside.operators.correlation import compute_correlations
from kerbside.operators.dedup import anti_join_on_key, keep_first, keep_last, mark_first
from kerbside.operators.graph import connected_components, pagerank
from kerbside.operators.quantiles import median, quartile, rank_values
from kerbside.operators.skew import salted_join, salt
from kerbside.sources.tables import literal_df
from tests.brute_force import groups_of, page_rank
from tests.support import collect_sorted, values


@pytest.fixture(scope="module")
def copies(spark):
    """Return 3,000 skewed rows: a third have key 0, and keys ending in 7 are replaced with null."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 7 THEN id % 500 END AS key",
        "id AS position",
        "IF(id % 4 = 0, NULL, -id) AS payload",
    )


def group_by_key(df) -> dict:
    grouped = {}
    for row in collect_sorted(df):
        grouped.setdefault(row[0], []).append(row)
    return grouped


def test_keep_first_and_keep_last_preserve_entire_rows(copies):
    groups = group_by_key(copies).values()
    first_df = keep_first(
        copies.repartition(7), ["key"], ["position"], rows=F.count("*")
    )
    assert collect_sorted(first_df) == [(*group[0], len(group)) for group in groups]
    assert collect_sorted(keep_last(copies, ["key"], ["position"])) == [
        group[-1] for group in groups
    ]


def test_mark_first_flags_first_row_per_key_without_dropping_rows(copies):
    marked_df = mark_first(copies, ["key"], ["position"], "is_first")
    assert marked_df.count() == 3000
    first_positions = sorted(group[0][1] for group in group_by_key(copies).values())
    assert values(marked_df.where("is_first"), "position") == first_positions


def test_anti_join_deduplicates_across_batches(spark):
    stored_df = literal_df(spark, {"position": "int", "key": "int"}, [])
    for batch in ([1, 2, 3, 4, 2, 5, 3], [2, 6, 7, 8, 3]):
        batch_df = literal_df(
            spark, {"position": "int", "key": "int"}, enumerate(batch)
        )
        new_df = anti_join_on_key(
            keep_first(batch_df, ["key"], ["position"]), stored_df, "key"
        )
        stored_df = stored_df.unionByName(new_df)
    assert values(stored_df, "key") == list(range(1, 9))


def test_salted_join_matches_unsalted_join(copies):
    counts_df = copies.groupBy("key").count()
    salted_df = salted_join(copies, counts_df, ["key"], spread_by=["position"])
    assert collect_sorted(salted_df) == collect_sorted(
        copies.join(counts_df, "key", "left")
    )


def test_salt_distributes_hot_key_across_buckets(copies):
    counts_df = copies.where("key = 0").groupBy(salt(copies, ["position"])).count()
    assert max(values(counts_df, "count")) < 60


def test_batches_are_contiguous_and_balanced(copies):
    batches = copies.groupBy(assign_batch_number(copies, F.col("position"), 4))
    bounds = collect_sorted(batches.agg(F.min("position"), F.max("position")))
    assert [low for _, low, _ in bounds] == [0, *(high + 1 for *_, high in bounds[:-1])]
    assert all(650 < high - low < 850 for _, low, high in bounds)


def test_quantiles_are_exact(copies):
    ranked_df = rank_values(copies, ["key"], F.col("payload") % 37)
    expected = []
    for key, rows in group_by_key(copies).items():
        numbers = sorted(
            math.fmod(payload, 37) for *_, payload in rows if payload is not None
        )
        indices = [math.ceil(len(numbers) * q / 4) - 1 for q in (1, 3)]
        quantiles = (
            [*map(numbers.__getitem__, indices), statistics.median(numbers)]
            if numbers
            else []
        )
        expected.append((key, *(quantiles or [None] * 3)))
    assert (
        collect_sorted(ranked_df.groupBy("key").agg(quartile(1), quartile(3), median()))
        == expected
    )


def test_correlations_exclude_nulls_pairwise(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        base_value = rng.gauss(0, 1)
        row = (base_value, 1e6 - base_value + rng.gauss(0, 1), 0.1, None if i else 1.0)
        rows.append([None if rng.random() < 0.3 else value for value in row])
    columns = ["plain", "far_from_zero", "constant", "single"]
    df = literal_df(spark, dict.fromkeys(columns, "double"), rows).repartition(7)
    expected = pd.DataFrame(rows, columns=columns, dtype=float).corr()
    matrix = collect_sorted(compute_correlations(df, columns))
    assert len(matrix) == 16
    for a, b, _, correlation in matrix:
        if {a, b} & {"constant", "single"}:
            assert correlation is None
        else:
            assert correlation == (
                1 if a == b else pytest.approx(expected[a][b], rel=1e-9)
            )


def test_connected_components_handles_long_chains_and_hubs(spark):
    edges = [
        *itertools.pairwise(range(120)),
        *((500, n) for n in range(300, 400)),
        (900, 900),
    ]
    components_df = connected_components(
        literal_df(spark, {"source": "bigint", "target": "bigint"}, edges)
    )
    grouped_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(grouped_df, "nodes") == groups_of(edges)


def test_pagerank_scores_are_within_tolerance(spark):
    rng = random.Random(5)
    pairs = rng.sample(list(itertools.permutations(range(25), 2)), 60)
    edges = [(*pair, rng.randrange(1, 9)) for pair in pairs]
    scores_df = pagerank(
        spark.range(30).toDF("node"),
        literal_df(
            spark, dict.fromkeys(["source", "target", "weight"], "bigint"), edges
        ),
        tolerance=1e-3,
    )
    actual = np.array([score for _, score in collect_sorted(scores_df)])
    assert np.abs(actual - page_rank(range(30), edges, 0.85)).sum() <= 1e-3
