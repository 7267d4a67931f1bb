"""Accelerated Lloyd's algorithm that scans only the points near cluster boundaries.

A point's *gap* is the distance to its second-nearest center minus the distance to its nearest. It
cannot change clusters until some center has moved by half that gap (Hamerly, "Making k-means even
faster", 2010). Points are therefore bucketed into layers by gap, and sums are precomputed for each
cell (one layer of one cluster). In each pass, cells whose assignments cannot have changed contribute
their precomputed sums, and only the points in the thin boundary cells are reassigned. The result is
the same as for a full scan.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from zonelab.functions.vectors import distance_tiles, scaled_squared_distance
from zonelab.operators.clustering.lloyd import Fit, tally
from zonelab.operators.clustering.points import (
    PACKED_SCHEMA,
    Block,
    DistributedPoints,
    pack_blocks,
    unpack,
)
from zonelab.runtime import cached

# Minimum gap of each layer except the outermost, as a fraction of the spread of the centers.
LAYER_GAP_THRESHOLDS = 2.0 ** np.arange(-12, 1, 0.5)
NUM_LAYERS = len(LAYER_GAP_THRESHOLDS) + 1

# Gaps are reduced by this fraction of the distance, a safety margin well above rounding error.
MARGIN = 1e-9

# Approximate cost of building the cells, in full passes over the points. Cells are rebuilt once
# this much work has been spent scanning points that fresh cells would have skipped.
CUT_COST = 6.0

# Number of points that a task buffers before bucketing them into cells.
POINT_BATCH_SIZE = 1 << 20


class _CellSnapshot(NamedTuple):
    """A fit's state when the cells were built, with each layer's gap threshold and ``tally``."""

    fit: Fit
    leads: np.ndarray
    sums: np.ndarray

    def open_layers(self, drift: float) -> int:
        """Count the layers, from the boundary inward, whose assignments ``drift`` may change."""
        return 1 + int(self.leads.searchsorted(2 * drift, "right"))

    def open_weight(self, drift: float) -> float:
        return self.sums[: self.open_layers(drift), 0].sum()

    def settled(self, fit: Fit, num_scanned_layers: int) -> np.ndarray:
        """Return the ``tally`` of the unscanned layers, adjusted to the current centers."""
        weight, *residuals, inertia = self.sums[num_scanned_layers:].sum(axis=0)
        shift = fit.centers - self.fit.centers
        scales_sq = np.square(_scales(fit))
        inertia = inertia + (
            scales_sq * shift * (weight * shift - 2 * np.array(residuals))
        ).sum(axis=0)
        return np.concatenate([weight, *(residuals - weight * shift), inertia])


class CellPoints:
    """Grouped points, bucketed into cached cells based on the centers of the fits being trained.

    Points are never shuffled. Lost cache partitions are recomputed from the same centers.
    """

    def __init__(self, points: DistributedPoints, caches: ExitStack):
        self._points, self._caches = points, caches
        self._cells: DistributedPoints | None = None
        # Keyed by id(fit): its cell snapshot (None if it has no points) and its state in the
        # previous pass.
        self._cuts: dict[int, _CellSnapshot | None] = {}
        self._last: dict[int, Fit] = {}
        self._wasted = 0.0

    def tally(self, fits: Sequence[Fit]) -> list[np.ndarray]:
        """Return each fit's ``tally`` over its group's points, or an empty array if it has none."""
        if any(id(fit) not in self._cuts for fit in fits) or self._has_drifted(fits):
            self._cut(fits)
            snapshots = [self._cuts[id(fit)] for fit in fits]
            return [s.sums.sum(axis=0).ravel() if s else np.empty(0) for s in snapshots]

        # Fits in the same group share its cells, so they must all scan the same layers.
        limits = dict.fromkeys(self._points.group_numbers, 0)
        for fit in fits:
            if snapshot := self._cuts[id(fit)]:
                limits[fit.group] = max(
                    limits[fit.group],
                    snapshot.open_layers(_max_center_shift(snapshot.fit, fit)),
                )
        needs_scan = f"layer < array({', '.join(map(str, limits.values()))})[group_no]"
        boundary_tallies = self._cells.where(needs_scan).total(tally, fits)

        def add_cached_sums(fit: Fit, boundary: np.ndarray) -> np.ndarray:
            if (snapshot := self._cuts[id(fit)]) is None:
                return boundary
            return snapshot.settled(fit, limits[fit.group]) + (
                boundary if boundary.size else 0.0
            )

        return list(map(add_cached_sums, fits, boundary_tallies))

    def _has_drifted(self, fits: Sequence[Fit]) -> bool:
        """Accumulate the extra scan cost of stale cells and return whether to rebuild them.

        Assumes that the centers will move about as far as they did in the previous iteration.
        """
        total_weight = stale_weight = 0.0
        for fit in fits:
            if snapshot := self._cuts[id(fit)]:
                fresh_weight = snapshot.open_weight(
                    2 * _max_center_shift(self._last[id(fit)], fit)
                )
                stale_weight += max(
                    snapshot.open_weight(_max_center_shift(snapshot.fit, fit))
                    - fresh_weight,
                    0,
                )
                total_weight += snapshot.open_weight(np.inf)
        self._last = {id(fit): replace(fit) for fit in fits}
        self._wasted += stale_weight / (total_weight or 1)
        return self._wasted >= CUT_COST

    def _cut(self, fits: Sequence[Fit]) -> None:
        self._caches.close()
        self._last, self._wasted = {id(fit): replace(fit) for fit in fits}, 0.0
        group_ids = self._points.group_numbers
        read_blocks = self._points.read_blocks
        by_group = defaultdict(list)
        for fit in self._last.values():
            by_group[group_ids[fit.group]].append(fit)
        thresholds = {
            group_id: LAYER_GAP_THRESHOLDS * _spread(group_fits[0])
            for group_id, group_fits in by_group.items()
        }

        def bucket_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            active_blocks = (
                block for block in read_blocks(batches) if block[0] in by_group
            )
            for group_id, values in _coalesce_blocks(active_blocks):
                min_gaps = np.min(
                    [
                        _distance_gaps(fit, Block.of(values))
                        for fit in by_group[group_id]
                    ],
                    axis=0,
                )
                layers = (
                    thresholds[group_id]
                    .searchsorted(min_gaps, "right")
                    .astype(np.uint8)
                )
                sorted_values = values.take(layers.argsort(kind="stable"), axis=1)
                cells = enumerate(
                    np.split(sorted_values, np.bincount(layers).cumsum(), axis=1)
                )
                yield from pack_blocks(
                    (group_id * NUM_LAYERS + n, cell) for n, cell in cells if cell.size
                )

        packed = self._points.rows.mapInArrow(bucket_partition, PACKED_SCHEMA)
        self._caches.enter_context(cached(packed))
        layer_ids = {
            (g, n): group_ids[g] * NUM_LAYERS + n
            for g in group_ids
            for n in range(NUM_LAYERS)
        }
        layer_fits = [
            replace(fit, group=(fit.group, n))
            for fit in fits
            for n in range(NUM_LAYERS)
        ]
        tallies = DistributedPoints(packed, layer_ids, unpack).total(tally, layer_fits)

        self._cuts = {}
        for fit, fit_tallies in zip(fits, batched(tallies, NUM_LAYERS)):
            sums = np.array(
                [np.resize(t, (4, len(fit.cluster_ids))) for t in fit_tallies]
            )
            snapshot = _CellSnapshot(
                self._last[id(fit)], thresholds[group_ids[fit.group]], sums
            )
            self._cuts[id(fit)] = snapshot if any(map(len, fit_tallies)) else None
        key_exprs = {
            "group_no": f"int(group_no div {NUM_LAYERS})",
            "layer": f"group_no % {NUM_LAYERS}",
        }
        with_layers = packed.withColumns(
            {name: F.expr(sql) for name, sql in key_exprs.items()}
        )
        self._cells = DistributedPoints(with_layers, group_ids, unpack)


@contextmanager
def in_cells(points: DistributedPoints) -> Iterator[CellPoints]:
    """Yield the points as ``CellPoints``, keeping the cells cached until the context exits."""
    with ExitStack() as caches:
        yield CellPoints(points, caches)


def _scales(fit: Fit) -> np.ndarray:
    return np.array([[fit.plane.lat_scale], [fit.plane.lon_scale]])


def _max_center_shift(previous: Fit, fit: Fit) -> float:
    """Return the maximum distance that any center has moved on the fit's plane."""
    return np.linalg.norm((fit.centers - previous.centers) * _scales(fit), axis=0).max()


def _spread(fit: Fit) -> float:
    return np.linalg.norm((fit.centers * _scales(fit)).std(axis=1)) or 1.0


def _distance_gaps(fit: Fit, block: Block) -> np.ndarray:
    gaps = np.empty(len(block.weights))
    for point_slice, tile in distance_tiles(
        block.positions, fit.centers, scaled_squared_distance(*_scales(fit)[:, 0])
    ):
        nearest = tile.min(axis=0)
        is_nearest = tile == nearest
        second_nearest = np.where(is_nearest, np.inf, tile).min(axis=0)
        second_nearest = np.where(is_nearest.sum(axis=0) > 1, nearest, second_nearest)
        gaps[point_slice] = (1 - MARGIN) * np.sqrt(second_nearest) - np.sqrt(nearest)
    return gaps


def _coalesce_blocks(
    blocks: Iterator[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Concatenate each group's points into fewer, larger blocks."""
    buffers, size = defaultdict(list), 0
    for group_id, values in blocks:
        buffers[group_id].append(values)
        if (size := size + values.shape[1]) >= POINT_BATCH_SIZE:
            yield from (
                (group_id, np.hstack(chunks)) for group_id, chunks in buffers.items()
            )
            buffers, size = defaultdict(list), 0
    yield from ((group_id, np.hstack(chunks)) for group_id, chunks in buffers.items())
