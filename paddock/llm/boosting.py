"""Gradient-boosted trees for the few features of a candidate span."""

from __future__ import annotations

import math

import numpy as np


class BoostedTrees:
    """A binary classifier of shallow trees, fitted on a small training set held in memory."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3):
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.start, self.trees = math.log(share / (1 - share)), []
        margin = np.full(len(rows), self.start)
        cuts = [(np.unique(c)[:-1] + np.unique(c)[1:]) / 2 for c in rows.T]
        for _ in range(rounds):
            guess = 1 / (1 + np.exp(-margin))
            step = np.zeros(len(rows))
            tree = self._grow(rows, cuts, labels - guess, guess * (1 - guess), np.arange(len(rows)), depth, rate, step)
            self.trees.append(tree)
            margin += step

    def _grow(self, rows, cuts, slope, curve, own, depth, rate, step):
        def gain(part):
            return slope[part].sum() ** 2 / (curve[part].sum() + 1)

        best = (1e-6, None, None, None)
        if depth:
            for feature, values in enumerate(cuts):
                for cut in values:
                    right = rows[own, feature] > cut
                    if right.any() and not right.all():
                        won = gain(own[right]) + gain(own[~right]) - gain(own)
                        best = max(best, (won, feature, cut, None), key=lambda x: x[0])
        if best[1] is None:
            value = rate * slope[own].sum() / (curve[own].sum() + 1)
            step[own] = value
            return float(value)
        right = rows[own, best[1]] > best[2]
        args = (slope, curve)
        return (best[1], float(best[2]), self._grow(rows, cuts, *args, own[~right], depth - 1, rate, step),
                self._grow(rows, cuts, *args, own[right], depth - 1, rate, step))

    def probability(self, row: list[float]) -> float:
        margin = self.start
        for tree in self.trees:
            while isinstance(tree, tuple):
                tree = tree[3] if row[tree[0]] > tree[1] else tree[2]
            margin += tree
        return 1 / (1 + math.exp(-margin))
