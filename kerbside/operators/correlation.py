"""Single-pass Pearson correlation matrices with pairwise deletion of nulls."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.text import to_sql_literals
from kerbside.sources.tables import literal_df, union_by_name

# A pair of indices into the list of metrics.
Pair = tuple[int, int]


def compute_correlations(
    df: DataFrame, metrics: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` per ``keys`` group and ordered metric pair.

    The correlation is null if either metric is constant or there are fewer than two rows, where
    Spark's built-in ``corr`` fails. Without ``keys``, every pair has a row even if ``df`` is empty.

    Rows are pre-aggregated by null pattern to keep the aggregation over the full data narrow.
    Each pair then pools the few patterns in which both of its metrics are non-null.
    """
    pairs = list(combinations_with_replacement(range(len(metrics)), 2))
    pattern_stats = _summarize_null_patterns(df, metrics, keys, pairs)
    if not keys:
        pattern_stats = union_by_name(
            [pattern_stats, literal_df(df.sparkSession, {"rows": "bigint"}, [[0]])]
        )
    metric_names = f"array({to_sql_literals(metrics)})"
    # Compute each pair once and emit it in both orders, so the matrix is exactly symmetric.
    return (
        _compute_pooled_correlations(pattern_stats, keys, pairs)
        .selectExpr("*", "explode(array_distinct(array(a, b))) AS leading")
        .selectExpr(
            *keys,
            f"{metric_names}[leading] AS metric_a",
            f"{metric_names}[a + b - leading] AS metric_b",
            "pair_count",
            "correlation",
        )
    )


def _summarize_null_patterns(
    df: DataFrame, metrics: Sequence[str], keys: Sequence[str], pairs: list[Pair]
) -> DataFrame:
    """Compute the row count, metric ``summaries`` and pairwise ``covariances`` per null pattern."""
    non_null_mask = " + ".join(
        f"IF({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(metrics)
    )
    summaries = (
        f"(avg({name}) mean, min({name}) low, max({name}) high)" for name in metrics
    )
    covariances = (f"covar_pop({metrics[a]}, {metrics[b]})" for a, b in pairs)
    return (
        df.selectExpr(*keys, *(f"CAST({name} AS DOUBLE)" for name in metrics))
        .groupBy(*keys, F.expr(non_null_mask).alias("pattern"))
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"array({', '.join(summaries)}) AS summaries"),
            F.expr(f"array({', '.join(covariances)}) AS covariances"),
        )
    )


def _compute_pooled_correlations(
    pattern_stats: DataFrame, keys: Sequence[str], pairs: list[Pair]
) -> DataFrame:
    """Compute the correlation of each pair ``a``, ``b`` over the patterns that have both metrics.

    The pooled covariance is the within-pattern covariance plus the covariance of the pattern means.
    """
    pair_indices = ", ".join(
        f"({a} a, {b} b, {ab} ab, {pairs.index((a, a))} aa, {pairs.index((b, b))} bb)"
        for ab, (a, b) in enumerate(pairs)
    )
    pair_window = Window.partitionBy(*keys, "a", "b")

    def mean_offset(side: str) -> Column:
        mean = F.expr(f"summaries[{side}].mean")
        weighted_sum = F.sum(F.col("weight") * mean).over(pair_window)
        return mean - F.try_divide(weighted_sum, F.sum("weight").over(pair_window))

    def comoment_sql(x: str, y: str) -> str:
        return f"sum(weight * (covariances[{x}{y}] + offset_{x} * offset_{y}))"

    def has_variance_sql(side: str) -> str:
        summary = f"IF(weight > 0, summaries[{side}], NULL)"
        return f"min({summary}.low) < max({summary}.high)"

    quotient = f"try_divide({comoment_sql('a', 'b')}, sqrt({comoment_sql('a', 'a')} * {comoment_sql('b', 'b')}))"
    correlation = f"IF({has_variance_sql('a')} AND {has_variance_sql('b')}, least(1D, greatest(-1D, {quotient})), NULL)"
    return (
        pattern_stats.selectExpr("*", f"inline(array({pair_indices}))")
        .selectExpr("*", "IF(covariances[ab] IS NULL, 0, rows) AS weight")
        .withColumns({"offset_a": mean_offset("a"), "offset_b": mean_offset("b")})
        .groupBy(*keys, "a", "b")
        .agg(
            F.sum("weight").alias("pair_count"),
            F.expr(correlation).alias("correlation"),
        )
    )
