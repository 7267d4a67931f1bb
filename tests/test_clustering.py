"""K-means on planted and degenerate points, within tasks and across partitions."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from zonelab.functions.geo import Plane
from zonelab.operators.clustering.cells import CellPoints
from zonelab.operators.clustering.fits import filter_best_fits, explode_centers
from zonelab.operators.clustering.kmeans import (
    refine_weighted,
    standardized_kmeans,
    weighted_kmeans,
)
from zonelab.operators.clustering.lloyd import StopRule
from zonelab.operators.clustering.points import DistributedPoints
from zonelab.operators.clustering.quality import (
    layout_quality,
    mark_best_k,
    sweep_zone_counts,
)
from zonelab.operators.clustering.scaling import measure_scaling
from zonelab.settings import POINTS_PER_TASK

POINTS_SCHEMA = "g string, lat double, lon double"
WEIGHTED_POINTS_SCHEMA = f"{POINTS_SCHEMA}, trips bigint"
CENTERS_SCHEMA = "g string, cluster_id bigint, centroid_lat double, centroid_lon double"
UNIT_PLANE = Plane(0.0, 0.0, 1.0, 1.0)
BLOB_CENTERS = [(0, 0), (0, 10), (10, 0), (10, 10)]


@pytest.fixture(params=["in tasks", "across partitions"])
def either_way(request, configure):
    if request.param == "across partitions":
        configure(POINTS_PER_TASK.setting, 0)


def blob_points(count: int) -> np.ndarray:
    return np.repeat(BLOB_CENTERS, count, axis=0) + np.random.default_rng(2).normal(
        0, 0.3, (4 * count, 2)
    )


@pytest.mark.usefixtures("either_way")
def test_refinement_applies_weights_and_keeps_empty_cluster_centers(frame):
    points = frame(
        WEIGHTED_POINTS_SCHEMA,
        [("a", 0, 0, 3), ("a", 0, 2, 1), ("a", 0, 10, 1), ("b", 0, 0, 1)],
    )
    init_centers = [
        ("a", 5, 0, 0),
        ("a", 8, 0, 10),
        ("a", 2, 0, 10),
        ("a", 3, 70, 70),
        ("c", 1, 0, 0),
    ]
    fits = refine_weighted(
        points, frame(CENTERS_SCHEMA, init_centers), ["g"], plane=UNIT_PLANE
    )
    assert sorted(map(tuple, explode_centers(fits, "g").collect())) == [
        ("a", 2, 0, 10, 1, 0),
        ("a", 3, 70, 70, 0, 0),
        ("a", 5, 0, 0.5, 4, 3),
        ("a", 8, 0, 10, 0, 0),
    ]


def test_inertia_uses_last_assignment_and_updated_centers(frame):
    points = frame(WEIGHTED_POINTS_SCHEMA, [("a", 0, x, 1) for x in (0, 2, 10)])
    init_centers = frame(CENTERS_SCHEMA, [("a", 0, 0, 0), ("a", 1, 0, 1)])
    assert (
        refine_weighted(points, init_centers, ["g"], StopRule(1), UNIT_PLANE)
        .first()
        .inertia
        == 32
    )


def test_fits_are_independent_of_partitioning(frame, configure):
    rows = [("ab"[n % 2], *point, n % 7 + 1) for n, point in enumerate(blob_points(15))]

    def fit(points):
        return weighted_kmeans(
            points, ["g"], ks=[2, 4], restarts=2, plane=UNIT_PLANE
        ).toArrow()

    local_fits = fit(frame(WEIGHTED_POINTS_SCHEMA, rows))
    assert local_fits.num_rows == 8
    assert_same_rows(
        fit(frame(WEIGHTED_POINTS_SCHEMA, rows[::-1]).repartition(3)), local_fits
    )
    configure(POINTS_PER_TASK.setting, 10)
    assert_same_rows(fit(frame(WEIGHTED_POINTS_SCHEMA, rows)), local_fits)


def test_initial_centers_are_sampled_by_weight_then_weighted_squared_distance(frame):
    points = frame(
        WEIGHTED_POINTS_SCHEMA, [("a", 0, 0, 6), ("a", 0, 1, 3), ("a", 0, 3, 1)]
    )
    fits = weighted_kmeans(
        points, ["g"], ks=[2], restarts=2000, plane=UNIT_PLANE
    ).collect()
    pair_counts = Counter(tuple(center.lon for center in fit.starts) for fit in fits)
    probabilities = {
        (0, 1): 0.6 / 4,
        (0, 3): 0.6 * 3 / 4,
        (1, 0): 0.3 * 6 / 10,
        (3, 1): 0.1 * 2 / 11,
    }
    for pair, prob in probabilities.items():
        assert pair_counts[pair] == pytest.approx(
            2000 * prob, abs=4 * (2000 * prob) ** 0.5
        )


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("starts", ["k-means++", "k-means||"])
def test_small_groups_get_one_center_per_point_including_duplicates(frame, starts):
    rows = [
        ("few", 0, 0, 1),
        ("few", 0, 1, 9),
        ("few", 0, 1, 2),
        *[("same", 5, 5, 1)] * 2,
    ]
    fits = weighted_kmeans(
        frame(WEIGHTED_POINTS_SCHEMA, rows), ["g"], plane=UNIT_PLANE, starts=starts
    )
    fits = filter_best_fits(fits, ["g"]).collect()
    trip_counts = {
        fit.g: sorted(center.trip_count for center in fit.centers) for fit in fits
    }
    assert trip_counts == {"few": [0, 1, 11], "same": [0, 2]}
    assert {(fit.inertia, fit.restart_no) for fit in fits} == {(0, 0)}


def test_kmeans_parallel_init_takes_five_passes_with_comparable_inertia(
    frame, configure, monkeypatch
):
    rng = np.random.default_rng(4)
    coords = rng.normal(size=(3000, 2)) * 0.2 + rng.integers(0, 7, (3000, 2)) ** 1.5
    weights = rng.integers(1, 50, 3000)
    points = frame(
        WEIGHTED_POINTS_SCHEMA,
        [("a", *point, weight) for point, weight in zip(coords, weights)],
    )

    def fit(rule: StopRule):
        return weighted_kmeans(
            points, ["g"], [40], 3, rule, UNIT_PLANE, starts="k-means||"
        ).toArrow()

    baseline_inertia = brute_force.median_kmeans_inertia(coords, weights, 40, 1)
    assert np.median(fit(StopRule(30))["inertia"]) < 1.25 * baseline_inertia

    local_fits = fit(StopRule(1))
    passes = []
    original_combined = DistributedPoints.combined
    monkeypatch.setattr(
        DistributedPoints,
        "combined",
        lambda *args: passes.append(args) or original_combined(*args),
    )
    configure(POINTS_PER_TASK.setting, 0)
    assert_same_rows(fit(StopRule(1)), local_fits)
    assert len(passes) == 5 + 1
    for init_centers in local_fits["starts"].to_pylist():
        assert (
            len(
                {*map(tuple, brute_force.positions(init_centers))}
                & {*map(tuple, coords)}
            )
            == 40
        )


def test_recovers_clusters_despite_extreme_outlier(frame):
    points = frame(
        POINTS_SCHEMA, [("a", *point) for point in (*blob_points(20), (1e5, 1e5))]
    )
    (fit,) = standardized_kmeans(points, measure_scaling(points, ["g"]), [5]).collect()
    assert sorted(center.trip_count for center in fit.centers) == [1, 20, 20, 20, 20]


def test_fit_runs_until_convergence_or_max_iterations(frame, monkeypatch):
    coords = {
        "even": np.random.default_rng(3).random((6000, 2)),
        "blobs": blob_points(8),
    }
    points = frame(
        POINTS_SCHEMA, [(group, *point) for group in coords for point in coords[group]]
    )
    passes = Counter()
    original_tally = CellPoints.tally

    def tally_spy(cells, fits):
        passes.update(fit.group[0] for fit in fits)
        return original_tally(cells, fits)

    monkeypatch.setattr(CellPoints, "tally", tally_spy)
    scaling = measure_scaling(points, ["g"])
    for max_iter in (2, 30):
        passes.clear()
        for fit in standardized_kmeans(points, scaling, [20], max_iter).collect():
            samples = coords[fit.g]
            centers = [center[1:3] for center in fit.centers]
            updated = brute_force.run_lloyd_iterations(
                samples, np.ones(len(samples)), centers, 1 / samples.std(axis=0), 1
            )
            assert passes[fit.g] == max_iter or np.abs(updated - centers).max() < 1e-9
        assert passes["even"] >= 2


def test_constant_column_standardizes_to_zero_across_partitions(spark):
    points = spark.range(0, 1001, 1, 7).selectExpr(
        "'a' AS g", "40.7123D AS lat", "id / 9 AS lon"
    )
    scaling = measure_scaling(points, ["g"])
    stats = scaling.standardize(points).selectExpr(
        "max(abs(z_lat))", "avg(z_lon)", "std(z_lon)"
    )
    assert stats.first() == pytest.approx((0, 0, 1))


def test_silhouette_matches_pairwise_reference(frame):
    coords = np.vstack([blob_points(12), [(5, 5)] * 20, [(30, 0)]])
    center_coords = [(0, 4), (9, 9), (6, 4), (30, 1), (-90, 90)]
    points = frame(
        POINTS_SCHEMA, [("a", *point) for point in coords] + [("b", 0, 0), ("b", 1, 1)]
    )
    centers = frame(
        CENTERS_SCHEMA,
        [("a", n, *center) for n, center in enumerate(center_coords)]
        + [("b", 0, 0, 0)],
    )
    a, b = sorted(
        layout_quality(points, centers, measure_scaling(points, ["g"])).collect()
    )
    scale = 1 / coords.std(axis=0, ddof=1)
    assert (a.n, a.clusters) == (len(coords), 4)
    assert a.silhouette == pytest.approx(
        brute_force.silhouette(coords, center_coords, scale)
    )
    assert a.wssse == pytest.approx(
        brute_force.squared_distances(coords, center_coords, scale).min(axis=1).sum()
    )
    assert (b.clusters, b.silhouette) == (1, None)


def test_k_sweep_recovers_synthetic_clusters(frame):
    points = frame(POINTS_SCHEMA, [("a", *point) for point in blob_points(500)])
    sweep = sweep_zone_counts(points, measure_scaling(points, ["g"]), ks=[2, 4, 7])
    (best,) = sweep.where("is_best").collect()
    assert (
        sorted(map(tuple, brute_force.positions(best.centers).round())) == BLOB_CENTERS
    )


def test_silhouette_ties_break_by_smallest_k(frame):
    scores = [
        ("a", 10, None),
        ("a", 20, 0.5),
        ("a", 15, 0.5),
        ("b", 15, None),
        ("b", 10, None),
    ]
    marked = mark_best_k(frame("g string, k int, silhouette double", scores), ["g"])
    assert {row.g: row.k for row in marked.where("is_best").collect()} == {
        "a": 15,
        "b": 10,
    }
