"""Simple reference implementations for checking the library's results on small inputs."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import SimpleNamespace

import numpy as np

from gradewood.forest import Forest


def weighted_f1(pairs: Sequence[Sequence[float]]) -> float:
    """Compute the F1 score of (label, prediction) pairs, weighted by label frequency."""
    labels, predictions = np.array(pairs, float).T
    total = 0.0
    for label in np.unique(labels):
        is_actual = labels == label
        is_predicted = predictions == label
        total += (
            is_actual.sum()
            * 2
            * (is_actual & is_predicted).sum()
            / (is_actual.sum() + is_predicted.sum())
        )
    return total / len(labels)


def majority_baseline_f1(labels: Sequence[int]) -> float:
    """Compute the weighted F1 score of always predicting the majority class."""
    majority_label = Counter(labels).most_common(1)[0][0]
    return weighted_f1([(label, majority_label) for label in labels])


def make_reference_predictor(forest: Forest) -> Callable[[Mapping[str, float]], float]:
    """Build a function that scores a single sample by traversing the trees in the node table."""
    rows = [SimpleNamespace(**node.asDict()) for node in forest.nodes.collect()]
    nodes = {(node.tree_no, node.node_no): node for node in rows}

    def predict(sample: Mapping[str, float]) -> float:
        feature_stats = zip(forest.features, forest.scaler.mean, forest.scaler.std)
        z_scores = [
            (sample[name] - mean) / std if std else 0
            for name, mean, std in feature_stats
        ]
        tree_probabilities = []
        for tree_no in range(forest.size.num_trees):
            node = nodes[tree_no, 0]
            while node.feature_no >= 0:
                goes_left = z_scores[node.feature_no] <= node.threshold
                node = nodes[tree_no, node.left_no if goes_left else node.right_no]
            tree_probabilities.append(
                np.array(node.class_counts) / sum(node.class_counts)
            )
        probability = np.mean(tree_probabilities, axis=0)
        return float(np.flatnonzero(probability >= probability.max() - 1e-9)[0])

    return predict


def read_part_lines(directory: Path | str) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return "".join(path.read_text(encoding="utf-8") for path in part_files).splitlines()
