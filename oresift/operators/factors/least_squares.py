"""Per-task kernel for an ALS half-step, which solves many small ridge regressions in batches."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from oresift.operators.graph.kernel import SparseRatings, UpdateRule

_NUMBERS_PER_BATCH = 1 << 20

# Minimum penalty as a fraction of the trace. Less would be lost to rounding, and the matrix might not be definite.
_LEAST_PENALTY = 1e-14


def solve_ridge(
    grams: np.ndarray, penalties: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve each system ``(gram + penalty * I) x = rhs`` by Cholesky decomposition and forward/back substitution."""
    size = grams.shape[1]
    penalties = np.maximum(penalties, _LEAST_PENALTY * np.einsum("nii->n", grams))
    lower = np.linalg.cholesky(grams + penalties[:, None, None] * np.eye(size))
    solution = rhs.copy()
    for i in range(size):
        solution[:, i] = (
            solution[:, i] - np.einsum("ni,ni->n", lower[:, i, :i], solution[:, :i])
        ) / lower[:, i, i]
    for i in reversed(range(size)):
        solution[:, i] /= lower[:, i, i]
        solution[:, :i] -= lower[:, i, :i] * solution[:, i, None]
    return solution


@dataclass(frozen=True)
class LeastSquares(UpdateRule):
    """Update rule that fits ``width`` factors to each id's ratings, with an L2 ``regularization`` per rating."""

    width: int
    regularization: float

    def sums(self, ratings: SparseRatings, fixed_factors: np.ndarray) -> np.ndarray:
        """Return one row per id: its rating count, then the right-hand side and Gram matrix of its normal equations."""
        sums = np.zeros((len(ratings.bounds) - 1, 1 + self.width + self.width**2))
        for ids, counts, design, targets in self._batches(ratings, fixed_factors):
            grams = (design.mT @ design).reshape(len(ids), -1)
            sums[ids] = np.column_stack(
                [counts, (targets[:, None] @ design)[:, 0], grams]
            )
        return sums

    def from_sums(self, sums: np.ndarray) -> np.ndarray:
        counts, rhs, grams = np.split(sums, [1, 1 + self.width], axis=1)
        return solve_ridge(
            grams.reshape(-1, self.width, self.width),
            self.regularization * counts[:, 0],
            rhs,
        )

    def values(self, ratings: SparseRatings, fixed_factors: np.ndarray) -> np.ndarray:
        """Solve for each id's factors, using the smaller dual system when there are fewer ratings than factors."""
        factors = np.zeros((len(ratings.bounds) - 1, self.width))
        for ids, counts, design, targets in self._batches(ratings, fixed_factors):
            penalties = self.regularization * counts
            if design.shape[1] < self.width:
                factors[ids] = (
                    solve_ridge(design @ design.mT, penalties, targets)[:, None]
                    @ design
                )[:, 0]
            else:
                factors[ids] = solve_ridge(
                    design.mT @ design, penalties, (targets[:, None] @ design)[:, 0]
                )
        return factors

    def _batches(
        self, ratings: SparseRatings, fixed_factors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of ids of similar degree, with their rating counts and zero-padded design matrices and targets.

        An entry that aggregates several rows is scaled by the square root of its row count.
        """
        degrees = np.diff(ratings.bounds)
        rated_ids = np.flatnonzero(degrees)
        buckets = np.ceil(2 * np.log2(degrees[rated_ids]))
        for bucket in np.unique(buckets):
            bucket_ids = rated_ids[buckets == bucket]
            max_degree = degrees[bucket_ids].max()
            batch_size = math.ceil(
                _NUMBERS_PER_BATCH / (max(max_degree, self.width) * self.width)
            )
            for ids in np.split(
                bucket_ids, range(batch_size, len(bucket_ids), batch_size)
            ):
                mask = np.arange(max_degree) < degrees[ids, None]
                idx = (ratings.bounds[ids, None] + np.arange(max_degree)) * mask
                weights = ratings.times[idx] * mask
                scale = np.sqrt(weights)
                yield ids, weights.sum(axis=1), fixed_factors[
                    ratings.partner[idx]
                ] * scale[:, :, None], ratings.rating[idx] * scale


class ExplainedSumOfSquares(LeastSquares):
    """Update rule that returns one value per id: its sum of squared ratings minus the fit's residual sum of squares."""

    def from_sums(self, sums: np.ndarray) -> np.ndarray:
        factors, (_, rhs, grams) = super().from_sums(sums), np.split(
            sums, [1, 1 + self.width], axis=1
        )
        fitted = np.einsum(
            "nij,nj->ni", grams.reshape(-1, self.width, self.width), factors
        )
        return (factors * (2 * rhs - fitted)).sum(axis=1, keepdims=True)

    def values(self, ratings: SparseRatings, fixed_factors: np.ndarray) -> np.ndarray:
        factors = super().values(ratings, fixed_factors)
        explained = np.zeros((len(factors), 1))
        for ids, _, design, targets in self._batches(ratings, fixed_factors):
            scores = np.einsum("nij,nj->ni", design, factors[ids])
            explained[ids, 0] = (scores * (2 * targets - scores)).sum(axis=1)
        return explained
