"""A fitted forest represented as a node table, loaded from the model tables or from MLlib."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewood.functions.scaler import Scaler
from gradewood.functions.trees import TIE_TOLERANCE, Trees
from gradewood.schema import FEATURES

# Per-task memory budget for forests. Larger forests are scored one group of trees at a time.
MAX_BROADCAST_BYTES = 256 * 2**20


class IncompleteModelError(ValueError):
    """Raised when a directory does not contain a complete saved model."""


class ForestSizeParams(NamedTuple):
    """Hyperparameters that determine the size of a forest."""

    num_trees: int
    max_depth: int

    def max_nodes(self) -> int:
        """Return the node count if every tree is fully grown to ``max_depth``."""
        return self.num_trees * (2 ** (min(self.max_depth, 62) + 1) - 1)


def can_broadcast_nodes(nodes: int, num_classes: int) -> bool:
    """Return whether this many nodes fit within the broadcast size limit."""
    return nodes * (num_classes + 4) * 8 <= MAX_BROADCAST_BYTES


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted scaler and the trees trained on its output.

    Attributes:
        nodes: ``tree_no`` (zero-based), ``node_no`` (0 is the root), ``feature_no`` (-1 in a leaf),
            ``threshold``, ``left_no``, ``right_no`` and ``class_counts``, indexed by label.
        features: feature column names, indexed by ``feature_no``.
    """

    nodes: DataFrame
    scaler: Scaler
    size: ForestSizeParams
    num_classes: int
    features: tuple[str, ...] = FEATURES
    model_id: int | None = None

    @cached_property
    def node_bound(self) -> int:
        """Upper bound on the node count. Runs a count only if the maximum is too big to broadcast."""
        upper_bound = self.size.max_nodes()
        return (
            upper_bound
            if can_broadcast_nodes(upper_bound, self.num_classes)
            else self.nodes.count()
        )

    @property
    def is_broadcastable(self) -> bool:
        """Whether the whole forest is small enough to broadcast."""
        return can_broadcast_nodes(self.node_bound, self.num_classes)

    @cached_property
    def broadcast(self) -> Broadcast:
        """Broadcast variable holding the fields of :class:`Trees`."""
        if not self.is_broadcastable:
            raise ValueError(
                f"A forest of {self.node_bound} nodes is too large to broadcast."
            )
        trees = Trees.from_nodes(self.nodes.toArrow())
        return self.nodes.sparkSession.sparkContext.broadcast(tuple(trees))

    @cached_property
    def groups(self) -> dict[int, "Forest"]:
        """Broadcast-sized groups of consecutive trees, keyed by the index of their first tree.

        A single tree that exceeds the broadcast limit gets its own group.
        """
        starts, group_node_count = [], 0
        for tree_no, node_count in sorted(
            self.nodes.groupBy("tree_no").count().collect()
        ):
            if not starts or not can_broadcast_nodes(
                group_node_count + node_count, self.num_classes
            ):
                starts.append(tree_no)
                group_node_count = 0
            group_node_count += node_count
        ends = [*starts[1:], self.size.num_trees]
        return {start: self._trees_from(start, end) for start, end in zip(starts, ends)}

    def first_trees(self, count: int) -> "Forest":
        """Return a forest limited to the first ``count`` trees."""
        return self._trees_from(0, min(count, self.size.num_trees))

    def id_column(self) -> Column:
        """Return the forest's id as a literal ``model_id`` column."""
        return F.lit(self.model_id).cast("bigint").alias("model_id")

    def _trees_from(self, start: int, end: int) -> "Forest":
        nodes_df = self.nodes.filter(F.col("tree_no").between(start, end - 1))
        nodes_df = nodes_df.withColumn("tree_no", F.col("tree_no") - start)
        return replace(
            self, nodes=nodes_df, size=self.size._replace(num_trees=end - start)
        )


def normalize_class_counts(counts_col: str) -> Column:
    """Normalize an array of class counts so that it sums to 1."""
    return F.expr(
        f"aggregate({counts_col}, 0D, (a, b) -> a + b, n -> transform({counts_col}, c -> c / n))"
    )


def argmax_class(probability: str) -> Column:
    """Return the most probable class, breaking ties within tolerance by lowest index."""
    is_max_expr = f"transform({probability}, p -> p >= array_max({probability}) - {TIE_TOLERANCE})"
    return F.expr(f"double(array_position({is_max_expr}, true) - 1)")
