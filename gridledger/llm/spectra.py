"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

In its eigenbasis, a symmetric matrix plus an outer product is a diagonal-plus-rank-one matrix. The updated
eigenvalues are the roots of a secular equation and interlace the previous ones (Bunch, Nielsen and
Sorensen, 1978). The scatter matrix is never formed explicitly.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(float).eps
# Rational interpolation converges in under ten iterations. This limit lets even pure bisection reach double precision.
_MAX_ITERATIONS = 200


@dataclass
class Spectrum:
    """The count and mean of a set of points, with the ascending eigenvalues and column eigenvectors of their scatter matrix."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of_nothing(cls, dim: int) -> "Spectrum":
        return cls(0, np.zeros(dim), np.zeros(dim), np.eye(dim))

    def add_points(self, points: np.ndarray) -> None:
        """Update the decomposition with a batch of points, one per row.

        The centred batch is first reduced to the R factor of its QR decomposition. R has the same scatter matrix
        but needs at most one update per dimension, regardless of the batch size.
        """
        if len(points):
            mean = points.mean(axis=0)
            self._add_group(len(points), mean, np.linalg.qr(points - mean, mode="r"))

    def merge(self, other: "Spectrum") -> None:
        """Merge another spectrum into this one, with one rank-one update per eigenpair."""
        if not self.count:
            self.count, self.mean, self.values, self.vectors = (
                other.count,
                other.mean,
                other.values,
                other.vectors,
            )
        elif other.count:
            self._add_group(
                other.count, other.mean, (other.vectors * np.sqrt(other.values)).T
            )

    def _add_group(
        self, count: int, mean: np.ndarray, scatter_factor: np.ndarray
    ) -> None:
        """Add a group's within-group scatter, plus a between-group term for the difference in means."""
        total = self.count + count
        mean_delta = mean - self.mean
        for row in (*scatter_factor, mean_delta * np.sqrt(self.count * count / total)):
            self.values, self.vectors = add_outer_product(
                self.values, self.vectors, row
            )
        self.count, self.mean = total, self.mean + mean_delta * (count / total)


def add_outer_product(
    values: np.ndarray, vectors: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and the eigenvectors of a positive semi-definite matrix plus `outer(row, row)`."""
    if not row.any():
        return values, vectors
    scale = max(values[-1], row @ row)
    poles, vectors = values / scale, vectors.copy()
    update = row @ vectors / np.sqrt(scale)
    active_indices = _deflate(poles, vectors, update)
    if len(active_indices):
        poles[active_indices], rotation = _solve_diagonal_plus_rank_one(
            poles[active_indices], update[active_indices]
        )
        vectors[:, active_indices] = vectors[:, active_indices] @ rotation
    order = np.argsort(poles, kind="stable")
    return poles[order] * scale, vectors[:, order]


def _deflate(poles: np.ndarray, vectors: np.ndarray, update: np.ndarray) -> np.ndarray:
    """Return the indices of the eigenpairs affected by the update. Rotates `vectors` and `update` in place.

    An eigenpair orthogonal to the update is unchanged. For two equal eigenvalues, a Givens rotation of their
    eigenvectors makes the first one orthogonal to the update.
    """
    tolerance = 4 * _EPSILON
    active_indices = np.flatnonzero(np.abs(update) * np.linalg.norm(update) > tolerance)
    ties = np.flatnonzero(np.diff(poles[active_indices]) <= tolerance)
    for pair in map(list, zip(active_indices[ties], active_indices[ties + 1])):
        norm = np.hypot(*update[pair])
        sine, cosine = update[pair] / norm
        vectors[:, pair] = vectors[:, pair] @ [[cosine, sine], [-sine, cosine]]
        update[pair] = 0, norm
    return np.delete(active_indices, ties)


def _solve_diagonal_plus_rank_one(
    poles: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors for strictly increasing `poles` and an `update` with no zero entries.

    The eigenvectors are built from the update vector for which the computed roots are exact, which keeps them
    orthogonal even for tightly clustered roots (Gu and Eisenstat, 1994).
    """
    roots, distances = _solve_secular_equation(poles, update**2)
    pole_diffs = poles - poles[:, None] - np.eye(len(poles))
    corrected_update = np.copysign(
        np.sqrt((distances / pole_diffs).prod(axis=0)), update
    )
    vectors = (corrected_update / distances).T
    return roots, vectors / np.linalg.norm(vectors, axis=0)


def _solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the roots x of 1 + sum(weights / (poles - x)) and a matrix with one row of `poles - x` per root.

    Each root is stored as a shift from its nearest pole to avoid cancellation in the distances. Each iteration fits a
    rational function using the two neighbouring poles (Li, 1993), falling back to bisection if it leaves the bracket.
    """
    indices = np.arange(len(poles))
    # The last root has no pole above it, so add a zero-weight sentinel pole beyond its upper bound.
    padded_poles = np.append(poles, poles[-1])
    weights = np.append(weights, 0)
    offsets = padded_poles - poles[:, None]
    offsets[:, -1] += 4 * weights.sum()
    half_gaps = offsets[indices, indices + 1] / 2
    upper_is_nearer = 1 + (weights / (offsets - half_gaps[:, None])).sum(axis=1) < 0
    offsets, left_mask = offsets[indices + upper_is_nearer], np.tri(
        *offsets.shape, dtype=bool
    )
    shift = np.where(upper_is_nearer, -half_gaps, half_gaps)
    low = np.minimum(shift, 0)
    high = np.maximum(shift, 0)
    for _ in range(_MAX_ITERATIONS):
        distances = offsets - shift[:, None]
        terms = weights / distances
        residual = 1 + terms.sum(axis=1)
        low = np.where(residual < 0, shift, low)
        high = np.where(residual < 0, high, shift)
        converged = np.abs(residual) <= 8 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        converged |= high - low <= 4 * _EPSILON * np.abs(shift)
        if converged.all():
            return poles[indices + upper_is_nearer] + shift, distances[:, :-1]
        slopes = terms / distances
        left_slope = slopes.sum(axis=1, where=left_mask)
        right_slope = slopes.sum(axis=1, where=~left_mask)
        left = distances[indices, indices]
        right = distances[indices, indices + 1]
        linear = (left + right) * residual - left * right * (left_slope + right_slope)
        constant = left * right * residual
        quadratic = residual - left * left_slope - right * right_slope
        sqrt_discriminant = np.sqrt(np.abs(linear**2 - 4 * constant * quadratic))
        with np.errstate(divide="ignore", invalid="ignore"):
            guess = shift + np.where(
                linear > 0,
                2 * constant / (linear + sqrt_discriminant),
                (linear - sqrt_discriminant) / (2 * quadratic),
            )
        shift = np.where(
            converged,
            shift,
            np.where((low < guess) & (guess < high), guess, (low + high) / 2),
        )
    raise ArithmeticError("a secular equation did not converge")
