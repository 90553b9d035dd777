"""Traverse a single tree that is too large to broadcast, using one join per level.

Both the tree and the samples stay distributed. The upper levels, where a few nodes receive all
samples, are small enough to broadcast. Deeper levels have enough nodes to distribute the samples
well, and adaptive query execution splits any partitions that are still skewed.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.forest import Forest, normalize_class_counts, can_broadcast_nodes
from gradewood.functions.samples import is_complete
from gradewood.sources.folders import materialise


def sum_along_paths(
    df: DataFrame,
    tree: Forest,
    node_exprs: Sequence[str],
    passthrough_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add an array with the sum of each expression along a complete row's decision path.

    Args:
        node_exprs: SQL expressions over a node's ``depth``, ``is_leaf``, class ``shares``,
            ``parent_shares`` and ``parent_feature_no``, and the row's ``passthrough_cols``.
    """
    df = materialise(df.withColumn("_row", F.monotonically_increasing_id()))
    sums = F.array(*[F.sum(F.expr(expr)) for expr in node_exprs])
    sums = (
        _visited_nodes(df, tree, passthrough_cols)
        .groupBy("_row")
        .agg(sums.alias(output_col))
    )
    return df.join(sums, "_row", "left").drop("_row")


def _visited_nodes(
    df: DataFrame, tree: Forest, passthrough_cols: Sequence[str]
) -> DataFrame:
    active_rows = df.filter(is_complete(tree.features)).select(
        "_row",
        *passthrough_cols,
        tree.scaler.column(tree.features).alias("z"),
        F.expr("0 AS node_no"),
        F.expr("CAST(NULL AS int) AS parent_feature_no"),
        F.expr("CAST(NULL AS array<double>) AS parent_shares"),
    )
    levels = []
    for depth, nodes in enumerate(_iter_node_levels(tree)):
        is_broadcastable = can_broadcast_nodes(nodes.count(), tree.num_classes)
        hinted_nodes = nodes.hint("broadcast" if is_broadcastable else "merge")
        level = materialise(active_rows.join(hinted_nodes, "node_no"))
        levels.append(level.withColumn("depth", F.lit(depth)))
        active_rows = level.filter("feature_no >= 0").selectExpr(
            "_row",
            *passthrough_cols,
            "z",
            "if(get(z, feature_no) <= threshold, left_no, right_no) AS node_no",
            "feature_no AS parent_feature_no",
            "shares AS parent_shares",
        )
    return reduce(DataFrame.union, levels).withColumn(
        "is_leaf", F.col("feature_no") < 0
    )


def _iter_node_levels(tree: Forest) -> Iterator[DataFrame]:
    """Yield the nodes of each level with their class ``shares``, starting at the root."""
    nodes = tree.nodes.withColumn("shares", normalize_class_counts("class_counts"))
    nodes = nodes.drop("tree_no", "class_counts")
    level = materialise(nodes.filter("node_no = 0"))
    while not level.isEmpty():
        yield level
        children = level.selectExpr("explode(array(left_no, right_no)) AS node_no")
        level = materialise(nodes.join(children.filter("node_no >= 0"), "node_no"))
