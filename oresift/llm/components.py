"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.llm.corpus import save_with_metrics
from oresift.operators.relational import skew_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node itself has no output row. In each iteration, every node moves its other edges to its smallest
    neighbour, and every edge is shortcut to the smallest neighbour of its target (pointer jumping, after Liu and
    Tarjan, 2019). The edge count never grows, and high-degree nodes only go through partial aggregations and
    skew-tolerant joins.
    """
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        root_parents = parents.select(
            F.col("node").alias("root"), F.col("parent").alias("beyond")
        )
        joined = skew_join(
            skew_join(edges, parents, "node"), root_parents, "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        endpoints = F.when(is_parent_edge, F.col("node")).otherwise(
            F.col("parent")
        ), F.coalesce("beyond", "root")
        changed = ~is_parent_edge | F.isnotnull("beyond")
        grouped_edges = joined.groupBy(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        )
        edges, metrics = save_with_metrics(
            grouped_edges.agg(F.max(changed).alias("moved")),
            "links",
            moved=F.max("moved"),
        )
        edges = edges.filter(F.col("node") != F.col("root")).drop("moved")
        if not metrics["moved"]:
            return edges
