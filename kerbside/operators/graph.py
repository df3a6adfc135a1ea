"""Connected components and PageRank, implemented as iterative joins over an edge table.

Each pass is checkpointed to shared scratch space, which truncates the query plan and limits
recomputation after an executor failure to one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.skew import salted_join
from kerbside.sources.storage import Scratch, materialize
from kerbside.sources.tables import union_by_name

_STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``source``, ``target``) with its ``component``.

    A component is identified by one of its nodes. In each pass, every node points to the neighbour
    with the lowest hash and merges into that neighbour's target (pointer jumping). The number of
    passes is logarithmic in the path length.
    """
    spark = edges.sparkSession
    with Scratch(spark, "components") as scratch:
        edges = scratch.materialize(edges.select("source", "target"))
        mappings = []
        while not mappings or not edges.isEmpty():
            neighbours = edges.selectExpr(
                "stack(2, source, target, target, source) AS (node, other)"
            )
            min_hash_node = "least((xxhash64(node) rank, node id), (xxhash64(other) rank, other id))"
            pointers = neighbours.groupBy("node").agg(
                F.expr(f"min({min_hash_node}).id AS component")
            )
            pointers = scratch.materialize(pointers)
            mapping = _relabel_nodes(pointers, "component", pointers).select(
                "node", "component"
            )
            mappings.append(scratch.materialize(mapping))
            for endpoint in ("source", "target"):
                edges = _relabel_nodes(edges, endpoint, mappings[-1])
            edges = scratch.materialize(edges.filter("source != target").distinct())
        nodes = mappings[0].toDF("member", "group")
        for mapping in mappings[1:]:
            nodes = _relabel_nodes(nodes, "group", mapping)
        return materialize(
            nodes.selectExpr("member AS node", "group AS component"), "components"
        )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` from edges (``source``, ``target``, ``weight``).

    Scores sum to 1, with a total error of at most ``tolerance``. Teleportation is uniform, so
    scores are proportional to the expected visit counts of random walks that start once from each
    node and never teleport. Each step joins the visit counts to the edges and sums them by target.
    """
    with Scratch(nodes.sparkSession, "visiting-shares") as scratch:
        out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
        transitions = salted_join(
            edges, out_weights, ["source"], spread_by=["target"]
        ).selectExpr("source", "target", f"{damping}D * weight / outflow AS chance")
        # Zero-probability self-loops preserve nodes that have no incoming edges.
        self_loops = nodes.selectExpr(
            "node AS source", "node AS target", "0D AS chance"
        )
        transitions = scratch.materialize(union_by_name([transitions, self_loops]))

        visits_expr = F.expr("1 + sum(visits * chance) AS visits")
        decay = damping**_STEPS_PER_PASS
        visits, total = nodes.selectExpr("node", "0D AS visits"), 0
        while True:
            for _ in range(_STEPS_PER_PASS):
                contributions = transitions.join(
                    visits.toDF("source", "visits"), "source"
                )
                visits = contributions.groupBy(F.col("target").alias("node")).agg(
                    visits_expr
                )
            visits = scratch.materialize(visits)
            previous_total, total = total, visits.agg(F.sum("visits")).first()[0] or 0
            # Visit counts only grow, and the increments decay geometrically, bounding the error.
            if 2 * (total - previous_total) * decay / (1 - decay) <= tolerance * total:
                scores = visits.select("node", (F.col("visits") / total).alias("score"))
                return materialize(scores, "visiting-shares")


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    return (
        df.join(mapping.toDF(column, "merged_into"), column, "left")
        .withColumn(column, F.coalesce("merged_into", column))
        .drop("merged_into")
    )
