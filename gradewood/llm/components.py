"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.llm.columns import aggregate_for_skewed_join
from gradewood.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node to the smallest node in its component. That root node has no row of its own.

    Input and output rows have a ``node`` and a smaller ``root``. Each step is a grouped minimum and
    a join, so no task holds a whole component, and a chain of n nodes takes about log n steps.
    """
    edges = scratch.table(edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = scratch.table(_small_star(_large_star(edges)))
        scratch.drop(previous_edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("count(*) > 1 AND any(has_root)").alias("tangled")
    )
    return nodes.filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    min_roots = aggregate_for_skewed_join(
        edges, "node", F.min("root").alias("lowest")
    ).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = aggregate_for_skewed_join(edges, "node", F.min("root").alias("lowest"))
    joined = edges.join(min_roots, "node")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
