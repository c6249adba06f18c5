"""Maintain the eigendecomposition of a scatter matrix under rank-one updates.

The updated eigenvalues are the roots of a secular equation (Bunch, Nielsen and Sorensen, 1978).
Eigenpairs unaffected by the update are deflated first, and the new eigenvectors are computed so
that they stay orthogonal even for tightly clustered roots (Gu and Eisenstat, 1994).
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

_TOLERANCE = 8 * np.finfo(float).eps
# Interpolation converges in about six steps. This limit lets bisection alone reach full precision.
_MAX_ITERATIONS = 200


class Spectrum(NamedTuple):
    """The row count, mean and eigendecomposition of the scatter matrix of a set of rows.
    ``values`` holds ascending eigenvalues, and ``vectors`` one eigenvector per column.
    """

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of_rows(cls, batches: Iterable[np.ndarray], dim: int) -> Self:
        """Compute the spectrum of the rows in a stream of non-empty matrices.

        One update costs as much as accumulating dim^2 rows into a triangular QR factor, whose
        ``dim`` rows have the same scatter. That many rows are therefore accumulated before updating.
        """
        spectrum = cls(0, np.zeros(dim), np.zeros(dim), np.eye(dim))
        n, mean, factor = initial_state = 0, np.zeros(dim), np.zeros((0, dim))
        for rows in batches:
            batch_mean = rows.mean(axis=0)
            n, mean, correction = _pool_means(n, mean, len(rows), batch_mean)
            factor = np.linalg.qr(
                np.vstack([factor, rows - batch_mean, correction]), mode="r"
            )
            if n >= dim**2:
                spectrum = spectrum.updated(n, mean, factor)
                n, mean, factor = initial_state
        return spectrum.updated(n, mean, factor)

    def updated(self, n: int, mean: np.ndarray, factor: np.ndarray) -> Self:
        """Return the spectrum after adding ``n`` rows with the given ``mean``.

        The scatter matrix of the added rows is ``factor.T @ factor``.
        """
        if not n:
            return self
        n, mean, correction = _pool_means(self.n, self.mean, n, mean)
        values, vectors = self.values, self.vectors
        for row in (*factor, correction):
            values, vectors = rank_one_update(values, vectors, row)
        return type(self)(n, mean, values, vectors)

    def merged(self, other: Self) -> Self:
        """Return the combined spectrum, applying one update per eigenpair of ``other``."""
        return self.updated(
            other.n, other.mean, (other.vectors * np.sqrt(other.values)).T
        )


def _pool_means(
    n: int, mean: np.ndarray, other_n: int, other_mean: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the pooled count and mean of two groups, and a scatter correction row.

    The row's outer product is the between-group scatter.
    """
    total, delta = n + other_n, other_mean - mean
    return total, mean + delta * (other_n / total), delta * np.sqrt(n * other_n / total)


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and the eigenvectors after adding a row's outer product."""
    coeffs, vectors = row @ vectors, vectors.copy()
    scale = max(values[-1], coeffs @ coeffs)
    _deflate_equal_values(values, vectors, coeffs, _TOLERANCE * scale)
    active = np.abs(coeffs) * np.linalg.norm(coeffs) > _TOLERANCE * scale
    if not active.any():
        return values, vectors

    poles = values[active] / scale
    coeffs = coeffs[active] / np.sqrt(scale)
    gaps = _secular_gaps(poles, coeffs**2)
    # Use the coefficients for which the computed roots are exact, to keep eigenvectors orthogonal.
    pole_diffs = poles - poles[:, None]
    np.fill_diagonal(pole_diffs, -1)
    rotation = np.copysign(np.sqrt(np.prod(gaps / pole_diffs, axis=0)), coeffs) / gaps
    rotation /= np.linalg.norm(rotation, axis=1, keepdims=True)

    values = values.copy()
    values[active] -= gaps.diagonal() * scale
    vectors[:, active] = vectors[:, active] @ rotation.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _deflate_equal_values(
    values: np.ndarray, vectors: np.ndarray, coeffs: np.ndarray, tolerance: float
) -> None:
    """Deflate each run of equal eigenvalues in place with a Householder reflection.

    Only the last eigenvector of the run keeps a nonzero coefficient.
    """
    bounds = np.flatnonzero(np.diff(values, prepend=-np.inf, append=np.inf) > tolerance)
    for run in np.flatnonzero(np.diff(bounds) > 1):
        cluster = slice(bounds[run], bounds[run + 1])
        if signed_norm := np.copysign(
            np.linalg.norm(coeffs[cluster]), coeffs[cluster][-1]
        ):
            normal = coeffs[cluster] / signed_norm
            normal[-1] += 1
            vectors[:, cluster] -= np.outer(
                vectors[:, cluster] @ normal, normal / normal[-1]
            )
            coeffs[cluster] = 0
            coeffs[cluster.stop - 1] = -signed_norm


def _secular_gaps(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the matrix of pole j minus root i, for the roots x of 1 + sum(weights / (poles - x)).

    Root i lies between poles i and i + 1. It is stored as an offset from the nearer of the two, so
    that the gaps have full relative precision. Each iteration solves an approximation with only
    those two poles, and falls back to bisection if the result is outside the bracket.
    """
    indices = np.arange(len(poles))
    # The last root is at most sum(weights) above its pole, so add a zero-weight pole beyond it.
    widths = np.append(np.diff(poles), 2 * weights.sum())
    pole_diffs = poles - poles[:, None]
    in_upper_half = 1 + (weights / (pole_diffs - widths[:, None] / 2)).sum(axis=1) < 0
    in_upper_half[-1] = False
    pole_diffs = pole_diffs[indices + in_upper_half]
    left_pole = np.where(in_upper_half, -widths, 0)
    low = left_pole / 2
    high = (left_pole + widths) / 2
    offset = np.where(in_upper_half, low, high)
    left_mask = indices <= indices[:, None]

    for _ in range(_MAX_ITERATIONS):
        gaps = pole_diffs - offset[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        unconverged = np.abs(residual) > _TOLERANCE * (1 + np.abs(terms).sum(axis=1))
        if not unconverged.any():
            break
        low = np.where(residual < 0, offset, low)
        high = np.where(residual < 0, high, offset)
        slopes = terms / gaps
        slope = slopes.sum(axis=1)
        left_slope = (slopes * left_mask).sum(axis=1)
        left_gap = left_pole - offset
        right_gap = left_pole + widths - offset
        a = residual - left_gap * left_slope - right_gap * (slope - left_slope)
        b = (left_gap + right_gap) * residual - left_gap * right_gap * slope
        c = left_gap * right_gap * residual
        sqrt_disc = np.sqrt(np.abs(b * b - 4 * a * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            guess = offset + np.where(
                b > 0, 2 * c / (b + sqrt_disc), (b - sqrt_disc) / (2 * a)
            )
        guess = np.where((low < guess) & (guess < high), guess, (low + high) / 2)
        offset = np.where(unconverged, guess, offset)
    return gaps
