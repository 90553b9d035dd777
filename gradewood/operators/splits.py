"""Exact Gini split search, and a single decision tree trained with it.

Forest training discretises each feature into 32 bins estimated from a sample. This module evaluates
every midpoint between adjacent distinct values, so results are deterministic and independent of
partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from gradewood.functions.samples import index_to_name
from gradewood.operators.cumulative import running_totals
from gradewood.operators.features import label_counts, unpivot_features
from gradewood.schema import FEATURES
from gradewood.sources.tables import create_local_df

# Impurities within this tolerance are treated as equal.
GINI_TOLERANCE = 1e-12

# Limit the depth because the tree should be human-readable and is held in memory during training.
MAX_TREE_DEPTH = 10

_ROOT_NODE_NO = 1
_NODE_SCHEMA = (
    "node_no int, node_depth int, row_count bigint, gini double, prediction double, "
    "feature string, threshold double"
)


@dataclass
class _Node:
    counts: list[int]
    cut: Row | None = None

    @property
    def gini(self) -> float:
        return 1 - sum(count * count for count in self.counts) / sum(self.counts) ** 2


def best_split_per_feature(labelled_df: DataFrame) -> DataFrame:
    """Return the ``threshold`` with the lowest ``gini`` for each non-constant ``feature``."""
    class_counts = label_counts(labelled_df) or {0: 0}
    splits_df = _find_best_splits(
        labelled_df.withColumn("node_no", F.lit(_ROOT_NODE_NO)),
        class_counts,
        per="feature_no",
    )
    feature = index_to_name("feature_no").alias("feature")
    return splits_df.select(feature, "threshold", "gini", "left_rows", "right_rows")


def grow_tree(labelled_df: DataFrame, max_depth: int) -> DataFrame:
    """Train an unpruned tree and return one row per node. Node n has children 2n and 2n + 1.

    A single pass over the data per level finds the best split for every node at that level.
    """
    if not 0 <= max_depth <= MAX_TREE_DEPTH:
        raise ValueError(f"max_depth must be between 0 and {MAX_TREE_DEPTH}.")
    class_counts = label_counts(labelled_df)
    nodes = {_ROOT_NODE_NO: _Node(list(class_counts.values()))} if class_counts else {}
    for depth in range(max_depth):
        impure_nodes = [
            n for n, node in nodes.items() if _depth(n) == depth and node.gini > 0
        ]
        if not impure_nodes:
            break
        routed_df = labelled_df.withColumn(
            "node_no", F.expr(_build_routing_sql(nodes, _ROOT_NODE_NO))
        )
        splits_df = _find_best_splits(
            routed_df.filter(F.col("node_no").isin(impure_nodes)),
            class_counts,
            per="node_no",
        )
        for split in splits_df.collect():
            if nodes[split.node_no].gini - split.gini > GINI_TOLERANCE:
                nodes[split.node_no].cut = split
                nodes[2 * split.node_no] = _Node(split.left_counts)
                nodes[2 * split.node_no + 1] = _Node(split.right_counts)

    def build_node_row(node_no: int, node: _Node) -> tuple:
        majority_label = list(class_counts)[node.counts.index(max(node.counts))]
        split_fields = (
            (FEATURES[node.cut.feature_no], node.cut.threshold)
            if node.cut
            else (None, None)
        )
        return (
            node_no,
            _depth(node_no),
            sum(node.counts),
            node.gini,
            float(majority_label),
            *split_fields,
        )

    rows = [build_node_row(node_no, nodes[node_no]) for node_no in sorted(nodes)]
    return create_local_df(labelled_df.sparkSession, rows, _NODE_SCHEMA)


def _depth(node_no: int) -> int:
    return node_no.bit_length() - 1


def _build_routing_sql(nodes: dict[int, _Node], node_no: int) -> str:
    """Build a SQL expression for the number of the leaf that a row reaches from this node."""
    split = nodes[node_no].cut
    if split is None:
        return str(node_no)
    left_condition = f"{FEATURES[split.feature_no]} <= double('{split.value}')"
    return f"if({left_condition}, {_build_routing_sql(nodes, 2 * node_no)}, {_build_routing_sql(nodes, 2 * node_no + 1)})"


def _find_best_splits(
    routed_df: DataFrame, class_counts: dict[int, int], per: str
) -> DataFrame:
    """Return the best split for each value of the ``per`` column.

    Ties are broken by lowest feature index, then lowest threshold.
    """
    group_cols = ["node_no", "feature_no"]
    count_cols = [f"n{label}" for label in class_counts]
    histogram_df = (
        unpivot_features(routed_df, ["node_no", "label"])
        .groupBy(*group_cols, "value")
        .agg(
            *[
                F.expr(f"count_if(label = {label}) AS n{label}")
                for label in class_counts
            ]
        )
    )
    totals_df = running_totals(
        histogram_df, group_cols, count_cols, at_most=sum(class_counts.values())
    )
    splits_df = _score_splits(totals_df, count_cols)

    # The best split's impurity is within tolerance of its slice's minimum and below that of every
    # preceding split. Few splits meet both conditions, so few are shuffled for the final ranking.
    slice_window = Window.partitionBy(*group_cols, "slice_no").orderBy("value")
    preceding_min = F.min("gini").over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_minimum = F.coalesce(F.col("gini") < preceding_min, F.lit(True))
    candidates_df = _filter_by_window_condition(
        splits_df, is_new_minimum & _is_near_minimum(slice_window)
    )

    rank_window = Window.partitionBy(per).orderBy("feature_no", "value")
    return _filter_by_window_condition(
        _filter_by_window_condition(candidates_df, _is_near_minimum(rank_window)),
        F.row_number().over(rank_window) == 1,
    )


def _score_splits(totals_df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    count_exprs_by_side = {
        "left": [f"{count_col}_up_to" for count_col in count_cols],
        "right": [
            f"({count_col}_total - {count_col}_up_to)" for count_col in count_cols
        ],
    }
    columns = []
    for side, count_exprs in count_exprs_by_side.items():
        columns += [
            f"array({', '.join(count_exprs)}) AS {side}_counts",
            f"{' + '.join(count_exprs)} AS {side}_rows",
            f"{' + '.join(f'double({n}) * {n}' for n in count_exprs)} AS {side}_squares",
        ]
    purity = "(left_squares / left_rows + right_squares / right_rows) / (left_rows + right_rows)"
    return (
        totals_df.filter("next_value IS NOT NULL")
        .selectExpr(
            "node_no", "feature_no", "slice_no", "value", "next_value", *columns
        )
        .selectExpr(
            "*", "(value + next_value) / 2 AS threshold", f"1 - {purity} AS gini"
        )
    )


def _is_near_minimum(window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.col("gini") <= F.min("gini").over(unbounded_window) + GINI_TOLERANCE


def _filter_by_window_condition(df: DataFrame, window_condition: Column) -> DataFrame:
    return df.withColumn("kept", window_condition).filter("kept").drop("kept")
