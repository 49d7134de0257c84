"""Distributed connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.distributed.skew import join_lookup
from plantloss.llm.execution import store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node reachable from it.

    Component roots are omitted from the output. The edge count never grows, and the iteration count is logarithmic in
    component size. Edges of high-degree nodes are pre-aggregated per task and split in joins, never sent to one task.
    """
    src, dst = edge_list.columns
    oriented = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = store(oriented.filter("node > parent").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges), "edges")), "edges")
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    return join_lookup(edges, min_parents, ["parent"], "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        join_lookup(edges, _min_parents(edges), ["node"])
        .select(node, "lowest")
        .toDF("node", "parent")
        .distinct()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "node")
    )
    role_counts = endpoints.groupBy("node").agg(
        F.expr("count_if(is_parent = 0) + max(is_parent) AS ties")
    )
    return role_counts.filter("ties > 1").count() == 0
