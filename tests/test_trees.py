"""Tests for batch tree inference, using synthetic trees and samples."""

import random
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from gradewood.functions import trees
from gradewood.functions.trees import Trees

NUM_FEATURES = 5
THRESHOLDS = [-inf, inf, nan, -0.0, *np.linspace(-2, 2, 41).tolist()]


def make_random_nodes(num_trees, depth):
    """Generate nodes for unbalanced trees whose leftmost path reaches the full depth.

    No node splits on the last feature.
    """
    rng, nodes = random.Random(depth), {}

    def add_subtree(tree_no, node_no, level):
        is_split = level < depth and (node_no == 2**level - 1 or rng.random() < 0.8)
        nodes[tree_no, node_no] = {
            "tree_no": tree_no,
            "node_no": node_no,
            "feature_no": rng.randrange(NUM_FEATURES - 1) if is_split else -1,
            "threshold": rng.choice(THRESHOLDS),
            "left_no": 2 * node_no + 1 if is_split else -1,
            "right_no": 2 * node_no + 2 if is_split else -1,
            "class_counts": [float(rng.randint(1, 99)) for _ in range(3)],
        }
        for child_offset in (1, 2) if is_split else ():
            add_subtree(tree_no, 2 * node_no + child_offset, level + 1)

    for tree_no in range(num_trees):
        add_subtree(tree_no, 0, 0)
    return nodes


def build_trees(nodes):
    return Trees.from_nodes(pa.Table.from_pylist(list(nodes.values())))


def make_random_samples(num_samples):
    """Generate samples with about half of the feature values exactly on a threshold."""
    rng = np.random.default_rng(1)
    shape = (num_samples, NUM_FEATURES)
    return rng.choice(THRESHOLDS, shape) + rng.choice([0, 0.03], shape)


@pytest.mark.parametrize(
    ("num_trees", "depth", "count"),
    [
        (2, 0, 3),
        (1, 1, 1),
        (130, 5, 40),
        (64, 6, 513),
        (65, 7, 40),
        (3, 12, 1100),
        (3, 8, 0),
    ],
)
def test_votes_exactly_match_naive_traversal(num_trees, depth, count):
    nodes = make_random_nodes(num_trees, depth)
    samples = make_random_samples(count)
    expected = np.zeros((count, 3))
    for votes, sample in zip(expected, samples):
        for tree_no in range(num_trees):
            node = nodes[tree_no, 0]
            while node["feature_no"] >= 0:
                side = (
                    "right_no"
                    if sample[node["feature_no"]] > node["threshold"]
                    else "left_no"
                )
                node = nodes[tree_no, node[side]]
            votes += np.array(node["class_counts"]) / sum(node["class_counts"])
    assert np.array_equal(build_trees(nodes).votes(samples), expected)


@pytest.mark.parametrize(("depth", "walked"), [(5, 0), (8, 2), (10, 4)])
def test_voting_traverses_only_levels_beyond_depth_six(monkeypatch, depth, walked):
    forest = build_trees(make_random_nodes(3, depth))
    left_lookup_flags = []

    def pick_spy(values, positions):
        left_lookup_flags.append(values is forest.left)
        return values[positions]

    monkeypatch.setattr(trees, "_pick", pick_spy)
    forest.votes(make_random_samples(20))
    assert sum(left_lookup_flags) == 3 * walked
