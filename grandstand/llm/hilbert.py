"""Shifted Hilbert curves for ordering projected vectors.

Keys follow Skilling, "Programming the Hilbert Curve" (2004). Shifts follow Liao, Lopez and
Leutenegger, "High Dimensional Similarity Search with Space Filling Curves" (ICDE 2001).
"""

from typing import NamedTuple

import numpy as np

AXES = 8
BITS = 7


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell, given its coordinates along the last axis."""
    axes = list(np.moveaxis(cells, -1, 0).astype(np.int64, order="C"))
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            high_bit = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - high_bit)
            axes[0] ^= swap_mask | low_mask * high_bit
            axis ^= swap_mask
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis >> level) ^ keys) & 1
    return keys


class HilbertCurves(NamedTuple):
    """A set of Hilbert curves for ordering points, each with its own projection and shift."""

    centre: np.ndarray
    projection: np.ndarray
    shifts: np.ndarray

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Compute each point's Hilbert key on each curve."""
        projected = ((points - self.centre) @ self.projection).reshape(
            -1, *self.shifts.shape
        )
        # Approximate the normal CDF so that the points fill the unit cube uniformly.
        unit_coords = (1 + np.tanh(0.85 * projected)) / 2
        return hilbert_keys(
            np.floor((unit_coords + self.shifts) * 2 ** (BITS - 1)), BITS
        )


def fit_curves(sample: np.ndarray, n_curves: int, seed: int) -> HilbertCurves:
    """Fit ``n_curves`` curves on random orthogonal axes, centred and scaled to a sample of points."""
    rng = np.random.default_rng(seed)
    n_dims = sample.shape[1]
    axes_per_basis = min(n_dims, n_curves * AXES)
    bases = [
        np.linalg.qr(rng.normal(size=(n_dims, axes_per_basis)))[0]
        for _ in range(0, n_curves * AXES, axes_per_basis)
    ]
    axes = np.hstack(bases)[:, : n_curves * AXES]
    std = (sample @ axes).std(axis=0)
    projection = axes / np.where(std > 1e-12, std, n_dims**-0.5)
    return HilbertCurves(
        sample.mean(axis=0), projection, rng.uniform(size=(n_curves, AXES))
    )
