"""Gradient-boosted regression trees for yes-or-no questions, on numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A full binary tree; the children of node ``i`` are ``2 * i + 1`` and ``2 * i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray


def _grow(x: np.ndarray, edges: list[np.ndarray], bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int) -> Tree:
    inner = 2**depth - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    node = np.zeros(len(x), np.int64)
    for at in range(inner):
        rows = np.flatnonzero(node == at)
        best = 1e-6
        g, h = gradient[rows].sum(), hessian[rows].sum()
        for f, cuts in enumerate(edges):
            if not len(cuts) or len(rows) < 2:
                continue
            own = bins[f, rows]
            gl = np.cumsum(np.bincount(own, gradient[rows], len(cuts) + 1))[:-1]
            hl = np.cumsum(np.bincount(own, hessian[rows], len(cuts) + 1))[:-1]
            gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
            if gain.max() > best:
                best, feature[at], threshold[at] = gain.max(), f, cuts[gain.argmax()]
        node[rows] = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
    leaf = node - inner
    total = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, hessian, inner + 1)
    return Tree(feature, threshold, total[0] / (total[1] + 1))


def _leaves(tree: Tree, x: np.ndarray) -> np.ndarray:
    node = np.zeros(len(x), np.int64)
    for _ in range(int(np.log2(len(tree.leaf)))):
        node = 2 * node + 1 + (x[np.arange(len(x)), tree.feature[node]] > tree.threshold[node])
    return tree.leaf[node - len(tree.feature)]


class Boosted(NamedTuple):
    base: float
    rate: float
    trees: list[Tree]

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.base)
        for tree in self.trees:
            score += self.rate * _leaves(tree, x)
        return 1 / (1 + np.exp(-score))


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> Boosted:
    """Fit trees to labels 0 and 1 by logistic loss with Newton steps. Each row counts
    ``weight`` times. Columns hold few different values; all of them can split."""
    mean = (weight @ y + 0.5) / (weight.sum() + 1)
    base = float(np.log(mean / (1 - mean)))
    edges = [np.unique(c)[:-1] for c in x.T]
    bins = np.array([np.searchsorted(cuts, c) for cuts, c in zip(edges, x.T)])
    model = Boosted(base, rate, [])
    score = np.full(len(x), base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        tree = _grow(x, edges, bins, weight * (y - p), weight * p * (1 - p), depth)
        model.trees.append(tree)
        score += rate * _leaves(tree, x)
    return model
