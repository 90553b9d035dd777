"""Vectorized forest traversal for one Arrow batch of standardized samples, the matrix ``z``.

The whole batch traverses one tree at a time, which keeps the tree in the CPU cache and is many
times faster than visiting every tree for each row. When only the leaves are needed, traversal of
the top levels is replaced by a bitmask lookup across many trees at once.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice, pairwise
from operator import ior
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Classes within this tolerance of the highest probability tie; the lowest index is predicted.
TIE_TOLERANCE = 1e-9

# A 64-bit mask holds one bit per path through this many tree levels.
_TOP_LEVELS = 6
_TREES_PER_LOOKUP = 64
_SAMPLES_PER_LOOKUP = 512

# Bitmask of the paths through the left child of each top node, in level order.
_LEFT_WAYS = np.array(
    [
        (2**num_paths - 1) << offset
        for num_paths in (
            2**levels_below for levels_below in reversed(range(_TOP_LEVELS))
        )
        for offset in range(0, 2**_TOP_LEVELS, 2 * num_paths)
    ],
    np.uint64,
)


class Trees(NamedTuple):
    """The nodes of all trees as arrays in level order, starting with the roots in tree order.

    A right child directly follows its left sibling. A leaf is its own left child and has an
    infinite threshold, so further traversal steps leave a sample at that leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    shares: np.ndarray
    splits_by_level: list[np.ndarray]
    num_trees: int

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> "Trees":
        """Build the level-order arrays from a table with one row per node, in any numbering."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree_no, node_no, feature_no, left_no, right_no = (
            nodes[name].to_numpy().astype(np.int64)
            for name in ("tree_no", "node_no", "feature_no", "left_no", "right_no")
        )
        # Find each child's row by binary search on the sorted composite key (tree_no, node_no).
        children = np.searchsorted(
            (tree_no << 32) + node_no,
            (tree_no[:, None] << 32) + np.column_stack([left_no, right_no]),
        )
        levels = [np.flatnonzero(node_no == 0)]
        while len(parents := levels[-1][feature_no[levels[-1]] >= 0]):
            levels.append(children[parents].ravel())

        order = np.concatenate(levels)
        splits = np.flatnonzero(feature_no[order] >= 0)
        left = np.arange(len(order))
        left[splits] = len(levels[0]) + 2 * np.arange(len(splits))
        counts = nodes["class_counts"].combine_chunks().flatten().to_numpy()
        counts = counts.reshape(len(node_no), -1)[order]
        return cls(
            feature=np.maximum(feature_no, 0)[order],
            threshold=np.where(feature_no >= 0, nodes["threshold"].to_numpy(), np.inf)[
                order
            ],
            left=left,
            shares=counts / counts.sum(axis=1, keepdims=True),
            splits_by_level=np.split(
                splits, np.cumsum([len(level) // 2 for level in levels[1:]])
            )[:-1],
            num_trees=len(levels[0]),
        )

    @property
    def depth(self) -> int:
        """The number of splits on the longest path."""
        return len(self.splits_by_level)

    def path(self, tree_no: int, z: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each sample's node index in one tree after 0, 1, 2, ... splits."""
        return self._descent(np.full(len(z), tree_no), z, self.depth)

    def votes(self, z: np.ndarray) -> np.ndarray:
        """Return each sample's leaf class probabilities, summed over all trees."""
        votes = np.zeros((len(z), self.shares.shape[1]))
        remaining_depth = max(self.depth - _TOP_LEVELS, 0)
        for start in range(0, self.num_trees, _TREES_PER_LOOKUP):
            roots = np.arange(start, min(start + _TREES_PER_LOOKUP, self.num_trees))
            for nodes in self._below_top(roots, z):
                (leaves,) = islice(
                    self._descent(nodes, z, remaining_depth), remaining_depth, None
                )
                votes += _pick(self.shares, leaves)
        return votes

    def cut_votes(
        self, z: np.ndarray, sizes: Sequence[tuple[int, int]]
    ) -> list[np.ndarray]:
        """Return the votes of the forest truncated to each (num_trees, depth), in one traversal."""
        zero_votes = np.zeros((len(z), self.shares.shape[1]))
        votes_by_depth = {depth: zero_votes.copy() for _, depth in sizes}
        votes_by_size = dict.fromkeys(sizes, zero_votes)
        for tree_no in range(self.num_trees):
            path = list(self.path(tree_no, z))
            for depth in votes_by_depth:
                votes_by_depth[depth] += _pick(
                    self.shares, path[min(depth, self.depth)]
                )
            for num_trees, depth in sizes:
                if tree_no + 1 == min(num_trees, self.num_trees):
                    votes_by_size[num_trees, depth] = votes_by_depth[depth].copy()
        return [votes_by_size[size] for size in sizes]

    def credits(self, z: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return feature contributions to each sample's class probability, summed over all trees."""
        contributions = np.zeros(z.size)
        row_offsets = np.arange(0, z.size, z.shape[1])
        probs = self.shares.ravel()
        num_classes = self.shares.shape[1]
        for tree_no in range(self.num_trees):
            steps = (
                (nodes, _pick(probs, nodes * num_classes + classes))
                for nodes in self.path(tree_no, z)
            )
            for (parent, parent_prob), (_, child_prob) in pairwise(steps):
                contributions[row_offsets + _pick(self.feature, parent)] += (
                    child_prob - parent_prob
                )
        return contributions.reshape(z.shape)

    def reach(self, z: np.ndarray, wildcard_masks: np.ndarray) -> Iterator[np.ndarray]:
        """For each row of ``wildcard_masks``, yield bitsets of the samples that can reach each leaf.

        Each row marks the features whose splits send every sample down both branches.
        """
        # Thresholds come from a few bins per feature, so most nodes share a few split predicates.
        thresholds, threshold_no = np.unique(self.threshold, return_inverse=True)
        num_features = z.shape[1]
        predicates, predicate_no = np.unique(
            threshold_no * num_features + self.feature, return_inverse=True
        )
        goes_left = _pack_bits(
            z.T[predicates % num_features]
            <= thresholds[predicates // num_features, None]
        )

        all_samples = _pack_bits(np.ones((1, len(z)), bool))
        leaves = self.leaves()
        reachable = np.tile(all_samples, (len(self.left), 1))
        for is_wildcard in wildcard_masks:
            wildcard_bits = all_samples * is_wildcard[predicates % num_features, None]
            may_go_left = goes_left | wildcard_bits
            may_go_right = ~goes_left | wildcard_bits
            for splits in self.splits_by_level:
                parents = _pick(reachable, splits)
                children = reachable[self.left[splits[0]] :][: 2 * len(splits)]
                children[0::2] = parents & _pick(may_go_left, predicate_no[splits])
                children[1::2] = parents & _pick(may_go_right, predicate_no[splits])
            yield _pick(reachable, leaves)

    def leaves(self) -> np.ndarray:
        """Return the indices of the leaf nodes."""
        return np.flatnonzero(self.left == np.arange(len(self.left)))

    def _descent(
        self, at: np.ndarray, z: np.ndarray, num_splits: int
    ) -> Iterator[np.ndarray]:
        """Yield each sample's node index after 0, 1, 2, ... splits, starting from nodes ``at``."""
        flat_values = z.ravel()
        row_offsets = np.arange(0, z.size, z.shape[1])
        yield at
        for _ in range(num_splits):
            flat_indices = _pick(self.feature, at)
            flat_indices += row_offsets
            goes_right = _pick(flat_values, flat_indices) > _pick(self.threshold, at)
            at = _pick(self.left, at)
            at += goes_right
            yield at

    def _below_top(self, roots: np.ndarray, z: np.ndarray) -> Iterator[np.ndarray]:
        """For each root, yield the node that each sample reaches after the top levels.

        A feature value above a node's threshold eliminates all paths through its left child, whether
        or not the sample visits that node. The sample follows the leftmost remaining path.
        """
        levels = [roots[:, None]]
        for _ in range(_TOP_LEVELS):
            left = self.left[levels[-1]]
            right = left + (left != levels[-1])
            levels.append(np.stack([left, right], axis=2).reshape(len(roots), -1))
        top_nodes = np.hstack(levels[:-1])

        lookups = []
        for feature_no, values in enumerate(z.T):
            thresholds, masks = _build_threshold_masks(
                self.threshold[top_nodes], self.feature[top_nodes] == feature_no
            )
            # Treat NaN as -inf: it sorts last but never compares greater than a threshold.
            lookups.append(
                (masks, np.searchsorted(thresholds, np.fmax(values, -np.inf)))
            )

        path_indices = np.empty((len(roots), len(z)), np.uint8)
        for start in range(0, len(z), _SAMPLES_PER_LOOKUP):
            chunk = slice(start, start + _SAMPLES_PER_LOOKUP)
            masks = reduce(
                ior,
                (_pick(table, bin_indices[chunk]) for table, bin_indices in lookups),
            )
            path_indices[:, chunk] = np.bitwise_count(masks & ~(masks + 1)).T
        return map(_pick, levels[-1], path_indices)


def argmax_classes(probability: np.ndarray) -> np.ndarray:
    """Return each row's most probable class, breaking ties within tolerance by lowest index."""
    return (
        probability >= probability.max(axis=1, keepdims=True) - TIE_TOLERANCE
    ).argmax(axis=1)


def _build_threshold_masks(
    thresholds: np.ndarray, uses_feature: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature's sorted unique thresholds and per-tree bitmasks of eliminated paths.

    Both arguments have one row per tree, with its top nodes in level order. ``uses_feature`` marks
    the nodes that split on the feature. Mask row ``i`` applies to values above exactly ``i``
    thresholds, and the least significant bit represents the leftmost path.
    """
    trees, nodes = np.nonzero(uses_feature)
    unique_thresholds, threshold_no = np.unique(
        thresholds[uses_feature], return_inverse=True
    )
    masks = np.zeros((len(unique_thresholds) + 1, len(uses_feature)), np.uint64)
    np.bitwise_or.at(masks, (threshold_no + 1, trees), _LEFT_WAYS[nodes])
    return unique_thresholds, np.bitwise_or.accumulate(masks)


def _pick(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return ``values[positions]``. Indices are always in range, and wrap mode is twice as fast."""
    return values.take(positions, axis=0, mode="wrap")


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into 64-bit words."""
    packed = np.packbits(np.ascontiguousarray(flags), axis=1, bitorder="little")
    return np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)]).view(np.uint64)
