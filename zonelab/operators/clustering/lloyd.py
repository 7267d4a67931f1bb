"""Weighted k-means++ initialization and Lloyd's algorithm, implemented as passes over points.

See Lloyd (1982), Arthur and Vassilvitskii (2007) and, for single-pass weighted sampling,
Efraimidis and Spirakis (2006).
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np

from zonelab.functions.geo import Plane
from zonelab.functions.vectors import scaled_squared_distance, find_nearest_centers
from zonelab.operators.clustering.points import Block, Group, Points


class StopRule(NamedTuple):
    """Iteration limit and convergence tolerances.

    A fit has converged once no center moves by more than ``absolute + relative * |old|`` along
    either axis.
    """

    max_iterations: int
    absolute: float = 1e-11
    relative: float = 0.0


@dataclass
class Fit:
    """Mutable k-means state for fitting one layout to one group's points.

    Centers are stored in degrees, with latitudes in row 0 and longitudes in row 1. Distances are
    computed on ``plane``. ``mass`` and ``inertia`` hold per-cluster statistics from the latest
    iteration: the total weight, and the weighted sum of squared distances to the updated center.
    """

    group: Group
    plane: Plane
    k: int
    cluster_ids: Sequence[int]
    restart_no: int = 0
    centers: np.ndarray = field(default_factory=lambda: np.empty((2, 0)))
    starts: np.ndarray | None = None
    mass: np.ndarray | None = None
    inertia: np.ndarray | None = None

    def project(self, positions: np.ndarray) -> np.ndarray:
        """Project positions onto the fit's plane."""
        return np.array(self.plane.project(*positions))

    def assign(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest center and the squared distance to it."""
        distance_fn = scaled_squared_distance(
            self.plane.lat_scale, self.plane.lon_scale
        )
        return find_nearest_centers(block.positions, self.centers, distance_fn)

    def move(self, totals: np.ndarray) -> np.ndarray:
        """Update each non-empty cluster's center to its mean and return the projected shifts."""
        self.mass, *offset_sums, cost = totals.reshape(4, -1)
        shift = np.array(offset_sums) / np.where(self.mass > 0, self.mass, 1.0)
        projected_shift = shift * [[self.plane.lat_scale], [self.plane.lon_scale]]
        self.centers = self.centers + shift
        self.inertia = np.maximum(
            cost - self.mass * np.square(projected_shift).sum(axis=0), 0.0
        )
        return projected_shift

    def absorb(self, totals: np.ndarray) -> None:
        """Update the centers with a new batch, weighting each existing center by its ``mass``."""
        batch_mass, *offset_sums, _ = totals.reshape(4, -1)
        self.mass = self.mass + batch_mass
        scaled_sums = np.array(offset_sums) * [
            [self.plane.lat_scale],
            [self.plane.lon_scale],
        ]
        means = self.project(self.centers) + scaled_sums / np.where(
            self.mass > 0, self.mass, 1.0
        )
        self.centers = np.where(
            batch_mass > 0, self.plane.unproject(*means), self.centers
        )


def tally(fit: Fit, block: Block) -> np.ndarray:
    """Sum the weights, weighted offsets in degrees and weighted squared distances per center."""
    labels, sq_distances = fit.assign(block)
    terms = (1.0, *(block.positions - fit.centers.take(labels, axis=1)), sq_distances)
    return np.array(
        [np.bincount(labels, block.weights * t, len(fit.cluster_ids)) for t in terms]
    )


def run_lloyd(
    compute_totals: Callable[[Sequence[Fit]], list[np.ndarray]],
    fits: Sequence[Fit],
    rule: StopRule,
) -> list[Fit]:
    """Iterate each fit until ``rule`` is met, and return the fits whose group has points.

    ``compute_totals`` computes every fit's ``tally`` in one pass over the points.
    """
    active = list(fits)
    for _ in range(rule.max_iterations):
        if not active:
            break
        results = zip(active, compute_totals(active))
        active = [
            fit
            for fit, totals in results
            if totals.size and _lloyd_step(fit, totals, rule)
        ]
    return [fit for fit in fits if fit.mass.any()]


def _lloyd_step(fit: Fit, totals: np.ndarray, rule: StopRule) -> bool:
    tolerance = rule.absolute + rule.relative * np.abs(fit.project(fit.centers))
    return bool((np.abs(fit.move(totals)) > tolerance).any())


def draw_starts(points: Points, fits: Sequence[Fit], seed: int) -> None:
    """Sample each fit's initial centers in proportion to weight times squared distance.

    Positions must be unique within a group. Random values come from hashing the position, so the
    samples do not depend on how the points are ordered or partitioned.
    """
    while pending := [
        fit for fit in fits if fit.centers.shape[1] < len(fit.cluster_ids)
    ]:
        for fit, sample in zip(
            pending, points.least(partial(_sample_point, seed), pending)
        ):
            fit.starts = fit.centers = np.column_stack([fit.centers, sample[-2:]])


def draw_sampling_keys(
    seed: int, fit: Fit, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's exponential sampling key and the uniform value it is derived from.

    The rate is the point's weight, times its squared distance to the nearest center if any exist.
    """
    num_centers = fit.centers.shape[1]
    rates = block.weights * (fit.assign(block)[1] if num_centers else 1.0)
    uniforms = _hash_to_uniform(
        block.positions, (seed, fit.group, fit.k, fit.restart_no, num_centers)
    )
    with np.errstate(divide="ignore", over="ignore"):
        return -np.log(uniforms) / rates, uniforms


def _sample_point(seed: int, fit: Fit, block: Block) -> np.ndarray:
    """Select the block's point with the smallest key, or sample uniformly if no key is finite."""
    sampling_keys, uniforms = draw_sampling_keys(seed, fit, block)
    index = (
        sampling_keys.argmin() if sampling_keys.min() < np.inf else uniforms.argmin()
    )
    return np.array([sampling_keys[index], uniforms[index], *block.positions[:, index]])


def _hash_to_uniform(positions: np.ndarray, salt: tuple) -> np.ndarray:
    """Hash each position to a value strictly between 0 and 1, independent across salts."""
    digest = hashlib.blake2b(repr(salt).encode(), digest_size=8).digest()
    bits = np.frombuffer(digest, "<u8")
    for axis in positions:
        # The shifts and multipliers come from the SplitMix64 finalizer.
        bits = bits ^ axis.view(np.uint64)
        bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        bits ^= bits >> np.uint64(31)
    return ((bits >> np.uint64(12)) + 0.5) / 2.0**52
