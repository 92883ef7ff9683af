"""Locality-sensitive hashing (LSH) using the cells of the E8 lattice.

Decoding follows Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers
and Codes" (1982). Hashing follows Jegou et al., "Query-Adaptive Locality Sensitive Hashing"
(ICASSP 2008).
"""

from itertools import product
from math import ceil, log, pi, sqrt
from typing import NamedTuple

import numpy as np

# The 240 shortest vectors of E8: the offsets from a cell to the neighbours it shares a face with.
ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if point.count(0) == 6]
    + [point for point in product((-0.5, 0.5), repeat=8) if point.count(0.5) % 2 == 0]
)

# Approximate per-axis distance between the projections of two vectors at the similarity threshold.
_NEAR_SPREAD = 0.25
# Per-axis variance of a point's offset from the centre of its cell.
_CELL_VARIANCE = 929 / 12960
# Mean collisions with unrelated vectors allowed per probe before finer cells are used.
_TARGET_COLLISIONS_PER_CELL = 512
_TRIALS = 10_000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Find the nearest E8 point to each 8-dimensional row by comparing the two cosets of D8."""
    int_points = _nearest_in_d8(points)
    half_int_points = _nearest_in_d8(points - 0.5) + 0.5
    sq_distances = [
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (int_points, half_int_points)
    ]
    return np.where(sq_distances[0] <= sq_distances[1], int_points, half_int_points)


class LatticeTables(NamedTuple):
    """Hash tables that each project a unit vector into a product of shifted E8 lattices.

    ``mixers`` holds the coefficients that hash a cell to one integer. Both ``shifts`` and
    ``mixers`` are indexed by table, lattice and axis.
    """

    projection: np.ndarray
    shifts: np.ndarray
    mixers: np.ndarray
    probes: int

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the home cell, then the ``probes`` nearest adjacent cells, per vector and table."""
        points = (unit_vectors @ self.projection).reshape(
            len(unit_vectors), *self.shifts.shape
        )
        return _compute_probe_cells(points + self.shifts, self.mixers, self.probes)


def plan_tables(
    n_vectors: int, n_dims: int, threshold: float, recall: float, probes: int, seed: int
) -> LatticeTables:
    """Build tables for ``n_vectors`` that find a pair at the threshold with probability ``recall``.

    Larger inputs use more lattices per table to keep cells small, and more tables to maintain
    recall. The distribution of a pair's Gaussian projections depends only on its angle, so the
    per-table collision probability can be simulated without data. Closer pairs have higher recall.
    """
    rng = np.random.default_rng(seed)
    scale = _NEAR_SPREAD / sqrt(2 - 2 * min(threshold, 0.9999))
    random_collision_prob = min((4 * pi * (scale**2 + _CELL_VARIANCE)) ** -4, 0.5)
    n_lattices = max(
        1,
        ceil(
            log(_TARGET_COLLISIONS_PER_CELL / max(n_vectors, 1))
            / log(random_collision_prob)
        ),
    )

    def generate_mixers(n_tables: int) -> np.ndarray:
        return rng.integers(2**63, size=(n_tables, n_lattices, 8))

    anchors, noise = rng.normal(0, scale, (2, _TRIALS, 1, n_lattices, 8))
    trial_shifts = rng.uniform(0, 2, anchors.shape)
    trial_mixers = generate_mixers(1)
    neighbours = threshold * anchors + sqrt(1 - threshold**2) * noise
    collisions = meet(
        *(
            _compute_probe_cells(points + trial_shifts, trial_mixers, probes)[:, 0]
            for points in (anchors, neighbours)
        )
    )
    n_tables = ceil(
        log(1 - recall) / log(1 - np.clip(collisions.mean(), 1 / _TRIALS, 0.9))
    )
    projection = rng.normal(0, scale, (n_dims, n_tables * n_lattices * 8))
    shifts = rng.uniform(0, 2, (n_tables, n_lattices, 8))
    return LatticeTables(projection, shifts, generate_mixers(n_tables), probes)


def probes_home_cell(cells: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Check whether the first vector of each pair probes the second's home cell in one table."""
    return (cells == others[:, :1]).any(axis=1)


def meet(cells: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Check whether each pair collides, i.e. either vector probes the other's home cell."""
    return probes_home_cell(cells, others) | probes_home_cell(others, cells)


def _nearest_in_d8(points: np.ndarray) -> np.ndarray:
    """Round all coordinates; if the sum is odd, round the one with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    max_error_mask = np.arange(8) == np.abs(errors).argmax(axis=-1)[..., None]
    parity = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + parity * max_error_mask * np.where(errors < 0, -1, 1)


def _compute_probe_cells(
    points: np.ndarray, mixers: np.ndarray, probes: int
) -> np.ndarray:
    centres = nearest_points(points)
    home_cells = ((2 * centres).astype(np.int64) * mixers).sum(axis=(2, 3))[..., None]
    root_projections = ((points - centres).reshape(-1, 8) @ ROOTS.T).reshape(
        *points.shape[:2], -1
    )
    nearest_faces = np.argpartition(-root_projections, probes, axis=-1)[..., :probes]
    # A cell's hash is linear in its centre, so moving along a root adds a constant offset.
    hash_offsets = (mixers @ (2 * ROOTS.T).astype(np.int64)).reshape(len(mixers), -1)
    return np.concatenate(
        [
            home_cells,
            home_cells + hash_offsets[np.arange(len(mixers))[:, None], nearest_faces],
        ],
        axis=-1,
    )
