"""Exact Shapley values of tree models for one batch of accounts, in NumPy.

A tree decomposes into a sum of cooperative games, one per leaf. Each feature on a leaf's path
scales the leaf value: by a 0/1 indicator of its split conditions if the feature is in the
coalition, and by the fraction of cover that satisfies them otherwise. For such a product, the
Shapley value is the integral of a polynomial (Owen, "Multilinear extensions of games", 1972),
which Gauss-Legendre quadrature evaluates exactly. The result equals path-dependent TreeSHAP
(Lundberg et al., 2020).

This module imports nothing from the package, so that it can be pickled by value for executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class FeatureCondition(NamedTuple):
    """One feature's merged split conditions on a leaf path: ``above < value <= up_to``, or null."""

    column: int
    above: float = -np.inf
    up_to: float = np.inf
    allows_null: bool = True
    cover_share: float = 1.0


class LeafPath:
    """One leaf's value and the conditions for reaching it."""

    # Paths with at most this many conditions precompute a lookup table of all possible outcomes.
    MAX_TABULATED = 6

    def __init__(self, value: float, conditions: Sequence[FeatureCondition]):
        self.value = value
        self.conditions = list(conditions)
        self._shares = np.array([[condition.cover_share] for condition in conditions])
        self._bits = 1 << np.arange(min(len(conditions), self.MAX_TABULATED))
        self._table = None
        if len(conditions) <= self.MAX_TABULATED:
            self._table = self._solve(
                (np.arange(2 ** len(conditions)) & self._bits[:, None]) > 0
            )

    def shapley_values(self, condition_mask: np.ndarray) -> np.ndarray:
        """Return Shapley values per condition and account, given a mask of satisfied conditions."""
        if self._table is None:
            return self._solve(condition_mask)
        return self._table.take(self._bits @ condition_mask, axis=1)

    def _solve(self, condition_mask: np.ndarray) -> np.ndarray:
        delta = condition_mask - self._shares
        points, weights = np.polynomial.legendre.leggauss(len(self.conditions) // 2 + 1)
        integral = np.zeros(condition_mask.shape)
        for point, weight in zip((points + 1) / 2, weights / 2, strict=True):
            factors = self._shares + delta * point
            integral += weight * factors.prod(axis=0) / factors
        return self.value * delta * integral


def compute_shapley_values(
    values: np.ndarray, leaf_paths: Sequence[LeafPath]
) -> np.ndarray:
    """Return Shapley values shaped like ``values``, which has a row per account and NaN for null."""
    values_by_feature = np.ascontiguousarray(values.T)
    is_null = np.isnan(values_by_feature)
    total = np.zeros(values_by_feature.shape)

    def evaluate_condition(condition: FeatureCondition) -> np.ndarray:
        value = values_by_feature[condition.column]
        in_range = (value > condition.above) & (value <= condition.up_to)
        return (
            in_range | is_null[condition.column] if condition.allows_null else in_range
        )

    for path in leaf_paths:
        contributions = path.shapley_values(
            np.array([evaluate_condition(condition) for condition in path.conditions])
        )
        for condition, contribution in zip(path.conditions, contributions, strict=True):
            total[condition.column] += contribution
    return total.T
