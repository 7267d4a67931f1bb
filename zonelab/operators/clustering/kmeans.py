"""Fit and refine layouts with k-means. Functions return a fits DataFrame unless noted otherwise."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.functions.geo import CITY_PLANE, Plane
from zonelab.operators.clustering.cells import in_cells
from zonelab.operators.clustering.fits import (
    PlaneLookup,
    filter_best_fits,
    explode_centers,
    collect_fits,
    fit_from_centers,
    fit_to_record,
    fit_schema,
    fits_to_dataframe,
)
from zonelab.operators.clustering.lloyd import (
    Fit,
    StopRule,
    draw_starts,
    run_lloyd,
    tally,
)
from zonelab.operators.clustering.membership import compute_cluster_totals
from zonelab.operators.clustering.oversampling import oversample_starts
from zonelab.operators.clustering.points import (
    Block,
    Group,
    Points,
    DistributedPoints,
    TaskPoints,
    collect_model,
    join_groups,
)
from zonelab.operators.clustering.scaling import Scaling
from zonelab.operators.nearest import CENTER_COLUMNS
from zonelab.runtime import to_arrow_table, repartition_across_cores
from zonelab.settings import POINTS_PER_TASK
from zonelab.vocabulary import SEED, ZONE_COUNT

# Zone-level fits use a plane in kilometers and six restarts, each run until it nearly converges.
ZONE_RESTARTS = 6
ZONE_RULE = StopRule(max_iterations=80, absolute=1e-8, relative=1e-5)

SEEDINGS = {"k-means++": draw_starts, "k-means||": oversample_starts}

# Maximum passes over all trips for a trip-level fit. It stops early if no center moves.
TRIP_ITERATIONS = 30

# Trip-level fits are initialized from the best of a few fits to a summary of the trips: a grid with
# GRID_SIDE cells per side, plus about EXACT_POSITIONS sampled positions not merged into any cell.
GRID_SIDE = 256
EXACT_POSITIONS = 2048
SUMMARY_RESTARTS = 3
SUMMARY_RULE = StopRule(max_iterations=30)


def weighted_kmeans(
    points: DataFrame,
    keys: Sequence[str],
    ks: Sequence[int] = (ZONE_COUNT,),
    restarts: int = ZONE_RESTARTS,
    stop_rule: StopRule = ZONE_RULE,
    plane: Plane = CITY_PLANE,
    seed: int = SEED,
    starts: str = "k-means++",
) -> DataFrame:
    """Fit ``min(k, points)`` centers to every group of weighted points, for each k and restart.

    Small groups, such as a zone table, are fitted in parallel, each within a single task. If any
    group exceeds ``POINTS_PER_TASK``, all are fitted in distributed passes, with the same result.

    ``starts`` selects the initialization method. 'k-means++' takes one pass per center, while
    'k-means||' takes five passes in total, which suits large groups or many centers. The two
    methods produce different initial centers.
    """
    if starts not in SEEDINGS:
        raise ValueError(
            f"Starts are drawn by {' or '.join(SEEDINGS)}, not by {starts!r}"
        )
    positions = _distinct_positions(points, keys).withColumn(
        "k", F.explode(F.lit(list(ks)))
    )
    fit_fn = _fit_in_tasks if _groups_are_small(points, keys) else _fit_in_passes
    return fit_fn(
        positions,
        keys,
        _FitConfig(lambda _: plane, restarts, stop_rule, seed, SEEDINGS[starts]),
    )


def refine_weighted(
    points: DataFrame,
    centers: DataFrame,
    keys: Sequence[str],
    stop_rule: StopRule = ZONE_RULE,
    plane: Plane = CITY_PLANE,
) -> DataFrame:
    """Refine each group's centers on its weighted points. Groups missing either are omitted."""
    if not _groups_are_small(points, keys):
        return _refine_in_passes(
            points, keys, collect_fits(centers, keys, lambda _: plane), stop_rule
        )
    schema = fit_schema(points, keys)

    def refine_group(key: tuple, demand: pa.Table, starts: pa.Table) -> pa.Table:
        fits = []
        if len(demand) and len(starts):
            center_rows = zip(*(starts[name].to_pylist() for name in CENTER_COLUMNS))
            group = tuple(part.as_py() for part in key)
            fits = [fit_from_centers(group, plane, len(starts), center_rows)]
        fits = run_lloyd(partial(_task_points(demand).total, tally), fits, stop_rule)
        return to_arrow_table((fit_to_record(fit, keys) for fit in fits), schema)

    grouped_points = points.select(*keys, "lat", "lon", "trips").groupBy(*keys)
    grouped_centers = centers.select(*keys, *CENTER_COLUMNS).groupBy(*keys)
    return grouped_points.cogroup(grouped_centers).applyInArrow(refine_group, schema)


def standardized_kmeans(
    points: DataFrame,
    scaling: Scaling,
    ks: Sequence[int] | Mapping[Group, Sequence[int]] = (ZONE_COUNT,),
    max_iterations: int = TRIP_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means to all points of each group on its standardized plane, once for each k.

    Each fit iterates over all its points until no center moves or ``max_iterations`` is reached,
    and all fits share each pass. Only the initial centers come from a summary, whose size does not
    depend on the number of points.
    """
    keys = scaling.keys
    ks_by_group = ks if isinstance(ks, Mapping) else dict.fromkeys(scaling.planes, ks)
    group_k_pairs = [
        (group, k) for group, group_ks in ks_by_group.items() for k in group_ks
    ]

    summary = join_groups(_summarize(points, scaling), keys, "k", group_k_pairs)
    config = _FitConfig(scaling.planes.get, SUMMARY_RESTARTS, SUMMARY_RULE, seed)
    initial_fits = collect_model(
        filter_best_fits(_fit_in_tasks(summary, keys, config), keys)
    )
    groups = [row[: len(keys)] for row in initial_fits]
    fits = [
        fit_from_centers(g, scaling.planes[g], row.k, row.centers)
        for g, row in zip(groups, initial_fits)
    ]
    return _refine_in_passes(points, keys, fits, StopRule(max_iterations))


def refine_standardized(
    points: DataFrame,
    centers: DataFrame,
    scaling: Scaling,
    max_iterations: int = TRIP_ITERATIONS,
) -> DataFrame:
    """Refine the given centers on all points in their group, stopping early only if none moves."""
    fits = collect_fits(scaling.attach(centers), scaling.keys, scaling.planes.get)
    return _refine_in_passes(points, scaling.keys, fits, StopRule(max_iterations))


def update_centers_incrementally(
    centers: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    plane: Plane = CITY_PLANE,
) -> DataFrame:
    """Return the centers DataFrame after one step of sequential k-means (MacQueen, 1967).

    Each center is the running mean of the ``trip_count`` points assigned to it so far. New points
    are assigned to their nearest center and update its mean. Centers with no new points do not move.
    """
    fits = collect_fits(centers, keys, lambda _: plane, mass="trip_count")
    for fit, totals in zip(fits, compute_cluster_totals(points, keys, fits)):
        fit.absorb(totals)
    return explode_centers(fits_to_dataframe(points, keys, fits), *keys).drop("inertia")


class _FitConfig(NamedTuple):
    """Settings for fitting a group from scratch."""

    plane_of: PlaneLookup
    restarts: int
    rule: StopRule
    seed: int
    seeding: Callable[[Points, Sequence[Fit], int], None] = draw_starts

    def run(
        self, points: Points, fit_specs: Sequence[tuple[Group, int, int]]
    ) -> list[Fit]:
        """Run all restarts for each ``(group, k, number of points)`` in ``fit_specs``."""
        fits = [
            Fit(group, self.plane_of(group), k, range(min(k, num_points)), restart_no)
            for group, k, num_points in fit_specs
            for restart_no in range(self.restarts)
        ]
        self.seeding(points, fits, self.seed)
        return run_lloyd(partial(points.total, tally), fits, self.rule)


def _groups_are_small(points: DataFrame, keys: Sequence[str]) -> bool:
    limit = POINTS_PER_TASK.value(points.sparkSession)
    return points.groupBy(*keys).count().where(f"count > {limit}").isEmpty()


def _distinct_positions(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return points.groupBy(*keys, "lat", "lon").agg(
        F.sum("trips").alias("trips"), F.count("*").alias("points")
    )


def _summarize(points: DataFrame, scaling: Scaling) -> DataFrame:
    """Summarize each group as weighted points: grid cell centroids plus sampled exact positions.

    The sample preserves a group's distribution when a distant outlier compresses it into few cells.
    """
    cell_keys = (
        F.expr(f"floor(try_divide({axis} - origin_{axis}, {axis}_span) * {GRID_SIDE})")
        for axis in ("lat", "lon")
    )
    sample_key = F.expr(
        f"if(pmod(xxhash64(lat, lon), n) < {EXACT_POSITIONS}, xxhash64(lat, lon), 0)"
    )
    # Initial centers are sampled by position hash, so round off floating-point noise from the sums.
    means = (F.expr(f"round(avg({axis}), 10) AS {axis}") for axis in ("lat", "lon"))
    cells = scaling.attach(points).groupBy(*scaling.keys, *cell_keys, sample_key)
    summary = cells.agg(*means, F.count("*").alias("trips"))
    return summary.selectExpr(*scaling.keys, "lat", "lon", "trips", "1L AS points")


def _task_points(table: pa.Table) -> TaskPoints:
    """Build sorted ``TaskPoints`` for a group, so that its sums do not depend on shuffle order."""
    values = np.array(
        [table[name].to_numpy() for name in ("lat", "lon", "trips")], np.float64
    )
    return TaskPoints(Block.of(values.take(np.lexsort(values), axis=1)))


def _fit_in_tasks(
    positions: DataFrame, keys: Sequence[str], recipe: _FitConfig
) -> DataFrame:
    schema = fit_schema(positions, keys)

    def fit_group(key: tuple, table: pa.Table) -> pa.Table:
        *group, k = (part.as_py() for part in key)
        num_points = int(table["points"].to_numpy().sum())
        fits = recipe.run(_task_points(table), [(tuple(group), k, num_points)])
        return to_arrow_table((fit_to_record(fit, keys) for fit in fits), schema)

    groups = repartition_across_cores(positions, *keys, "k").groupBy(*keys, "k")
    return groups.applyInArrow(fit_group, schema)


def _fit_in_passes(
    positions: DataFrame, keys: Sequence[str], recipe: _FitConfig
) -> DataFrame:
    group_sizes = collect_model(positions.groupBy("k", *keys).sum("points"))
    fits = []
    for k in sorted({row.k for row in group_sizes}):
        fit_specs = [(row[1:-1], k, row[-1]) for row in group_sizes if row.k == k]
        groups = (group for group, _, _ in fit_specs)
        with DistributedPoints.of(
            positions.where(f"k = {k}"), keys, groups
        ).cached() as points:
            fits += recipe.run(points, fit_specs)
    return fits_to_dataframe(positions, keys, fits)


def _refine_in_passes(
    points: DataFrame, keys: Sequence[str], fits: Sequence[Fit], stop_rule: StopRule
) -> DataFrame:
    with in_cells(
        DistributedPoints.of(points, keys, (fit.group for fit in fits))
    ) as cells:
        return fits_to_dataframe(points, keys, run_lloyd(cells.tally, fits, stop_rule))
