"""Small decision trees and forests in numpy, for classifiers fitted on labelled tables of a few hundred rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """Nodes in arrays; a leaf has feature -1 and holds the share of positive rows."""

    feature: np.ndarray
    limit: np.ndarray
    below: np.ndarray
    above: np.ndarray
    share: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Share of positives in the leaf that each row falls into."""
        node = np.zeros(len(rows), dtype=np.int64)
        while (inner := self.feature[node] >= 0).any():
            at = node[inner]
            low = rows[inner, self.feature[at]] <= self.limit[at]
            node[inner] = np.where(low, self.below[at], self.above[at])
        return self.share[node]


def _best_split(rows: np.ndarray, labels: np.ndarray, features: np.ndarray) -> tuple[float, int, float]:
    """Lowest weighted Gini impurity over all cuts: (impurity, feature, limit)."""
    best = (np.inf, -1, 0.0)
    n = len(labels)
    for f in features:
        order = np.argsort(rows[:, f], kind="stable")
        values, positives = rows[order, f], np.cumsum(labels[order])
        cuts = np.flatnonzero(values[1:] > values[:-1]) + 1
        if len(cuts):
            left, right = positives[cuts - 1], positives[-1] - positives[cuts - 1]
            impurity = left * (1 - left / cuts) + right * (1 - right / (n - cuts))
            k = int(np.argmin(impurity))
            if impurity[k] < best[0] - 1e-12:
                best = (float(impurity[k]), int(f), float(values[cuts[k] - 1] + values[cuts[k]]) / 2)
    return best


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int, rng: np.random.Generator | None = None) -> Tree:
    """A CART tree; with ``rng``, each node looks at a random half of the features, as in a forest."""
    nodes: list[list[float]] = []

    def grow(r: np.ndarray, y: np.ndarray, left: int) -> int:
        at = len(nodes)
        nodes.append([-1, 0.0, -1, -1, float(y.mean())])
        if left and 0 < y.mean() < 1:
            features = np.arange(r.shape[1])
            if rng is not None:
                features = rng.permutation(features)[: (r.shape[1] + 1) // 2]
            _, f, limit = _best_split(r, y, features)
            if f >= 0:
                low = r[:, f] <= limit
                below, above = grow(r[low], y[low], left - 1), grow(r[~low], y[~low], left - 1)
                nodes[at][:4] = [f, limit, below, above]
        return at

    grow(np.asarray(rows, dtype=float), np.asarray(labels, dtype=float), depth)
    feature, limit, below, above, share = map(np.array, zip(*nodes))
    return Tree(feature.astype(np.int64), limit, below.astype(np.int64), above.astype(np.int64), share)


def fit_forest(rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int) -> list[Tree]:
    """Trees on bootstrap samples of the rows."""
    rng = np.random.default_rng(seed)
    rows, labels = np.asarray(rows, dtype=float), np.asarray(labels, dtype=float)
    picks = [rng.integers(0, len(rows), len(rows)) for _ in range(trees)]
    return [fit_tree(rows[p], labels[p], depth, rng) for p in picks]


def forest_score(forest: list[Tree], rows: np.ndarray) -> np.ndarray:
    return np.mean([t.predict(rows) for t in forest], axis=0) if len(rows) else np.zeros(0)
