"""Gradient-boosted trees that are fitted on a bounded sample and applied as an expression."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit

from shoplake.llm.fitting import probability

NUM_BINS = 64
TREE_DEPTH = 5
LEARNING_RATE = 0.3
L2_PENALTY = 1.0
TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
)


@dataclass(frozen=True)
class Tree:
    """A full binary tree, level by level. A row goes right if its feature exceeds the cut."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), np.int64)
        for _ in range(TREE_DEPTH):
            values = rows[np.arange(len(rows)), np.take(self.features, nodes)]
            nodes = 2 * nodes + 1 + (values > np.take(self.cuts, nodes))
        return np.take(self.leaves, nodes - len(self.cuts))


def fit_trees(rows: np.ndarray, labels: np.ndarray, count: int) -> list[Tree]:
    """Newton boosting of the logistic loss. Features are counts, told apart up to 63."""
    binned = np.minimum(rows, NUM_BINS - 1)
    margins, trees = np.zeros(len(rows)), []
    for _ in range(count):
        predicted = probability(margins)
        trees.append(_fit_tree(binned, labels - predicted, predicted * (1 - predicted)))
        margins += trees[-1].predict(binned)
    return trees


def _fit_tree(rows: np.ndarray, residuals: np.ndarray, weights: np.ndarray) -> Tree:
    size, width = rows.shape
    nodes, features, cuts = np.zeros(size, np.int64), [], []
    for level in range(TREE_DEPTH):
        shape = (2**level, width, NUM_BINS)
        cells = ((nodes[:, None] * width + np.arange(width)) * NUM_BINS + rows).ravel()
        pull, mass = (
            np.bincount(cells, values.repeat(width), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, weights)
        )
        right_pull = pull[..., -1:] - pull
        right_mass = mass[..., -1:] - mass
        gains = pull**2 / (mass + L2_PENALTY) + right_pull**2 / (
            right_mass + L2_PENALTY
        )
        feature, cut = np.divmod(
            gains[..., :-1].reshape(2**level, -1).argmax(axis=1), NUM_BINS - 1
        )
        nodes = 2 * nodes + (rows[np.arange(size), feature[nodes]] > cut[nodes])
        features += feature.tolist()
        cuts += cut.tolist()
    pull, mass = (
        np.bincount(nodes, values, 2**TREE_DEPTH) for values in (residuals, weights)
    )
    return Tree(features, cuts, (LEARNING_RATE * pull / (mass + L2_PENALTY)).tolist())


def predict_margin(trees: Sequence[Tree], features: Column) -> Column:
    """The summed leaves of all `trees` for an array of `features` that is cheap to evaluate."""

    def add_leaf(total: Column, tree: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            goes_right = features[tree["features"][node]] > tree["cuts"][node]
            return 2 * node + 1 + goes_right.cast("int")

        leaf = aggregate(lit(list(range(TREE_DEPTH))), lit(0), descend) - (
            2**TREE_DEPTH - 1
        )
        return total + tree["leaves"][leaf]

    forest = from_json(lit(json.dumps([asdict(tree) for tree in trees])), TREES_SCHEMA)
    return aggregate(forest, lit(0.0), add_leaf)
