"""Test cell-based nearest-center search against exhaustive search."""

import math
import re

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.test_scale import get_physical_plan
from zonelab.functions.geo import Plane
from zonelab.operators.clustering.cells import in_cells
from zonelab.operators.clustering.fits import fit_from_centers
from zonelab.operators.clustering.lloyd import StopRule, run_lloyd, tally
from zonelab.operators.clustering.points import DistributedPoints
from zonelab.operators.gain import dispatch_gain
from zonelab.operators.nearest import CenterIndex
from zonelab.operators.nearest_grid import GridIndex
from zonelab.plans.trips import read_trips
from zonelab.sources.inputs import read_trip_layouts

CENTERS_SCHEMA = "g string, cluster_id bigint, centroid_lat double, centroid_lon double"


def make_fit(group: str, center_coords, scales=(1.0, 1.0)):
    centers = [
        (cluster_id, *map(float, center))
        for cluster_id, center in enumerate(center_coords)
    ]
    return fit_from_centers((group,), Plane(0.0, 0.0, *scales), len(centers), centers)


def test_interior_cell_aggregates_match_per_point_sums(frame):
    rng = np.random.default_rng(1)
    coords = {
        "smooth": rng.normal([40.7, -73.9], 0.05, (9000, 2)),
        "on borders": rng.integers(0, 5, (3000, 2)),
        "one spot": np.ones((600, 2)),
    }
    rows = [
        (g, *point, rng.integers(0, 9)) for g in coords for point in coords[g].tolist()
    ]
    fits = [
        make_fit("smooth", coords["smooth"][:20], (110.0, 84.0)),
        make_fit("on borders", [(0, 0), (2, 0), (2, 0), (0, 4), (4, 4)]),
        make_fit("absent", [(0, 0)]),
        make_fit("smooth", coords["smooth"][:3], (0.0, 2.0)),
        make_fit("one spot", [(1, 1), (1, 1)]),
        make_fit("one spot", [(5, 5)]),
    ]
    df = frame("g string, lat double, lon double, trips bigint", rows)
    points = DistributedPoints.of(df, ["g"], (fit.group for fit in fits))
    with in_cells(points) as cells:
        for step in (0, 0, 1e-4, 1e-2, 1.0):
            for fit in fits:
                fit.centers = fit.centers + step * rng.integers(
                    -1, 2, fit.centers.shape
                )
            expected = [
                pytest.approx(sums, 1e-9, 1e-9) for sums in points.total(tally, fits)
            ]
            assert cells.tally(fits) == expected


@pytest.mark.parametrize("cut_cost", [6.0, 0.3], ids=["cut seldom", "cut often"])
def test_cell_pruning_matches_full_scan_centers_with_fewer_points(
    frame, monkeypatch, cut_cost
):
    monkeypatch.setattr("zonelab.operators.clustering.cells.CUT_COST", cut_cost)
    coords = np.random.default_rng(1).normal(size=(60_000, 2))
    weights = np.ones(60_000)
    init_centers = brute_force.run_lloyd_iterations(
        coords[:20_000], weights[:20_000], coords[:8], 1
    )
    scan_fractions = []
    original_total = DistributedPoints.total

    def total_spy(points, measure, fits):
        sums = original_total(points, measure, fits)
        scan_fractions.append(
            sum(fit_sums[:8].sum() for fit_sums in sums) / len(coords)
        )
        return sums

    monkeypatch.setattr(DistributedPoints, "total", total_spy)
    df = frame("lat double, lon double", coords.tolist()).selectExpr("*", "'a' AS g")
    with in_cells(DistributedPoints.of(df, ["g"], [("a",)])) as cells:
        (fit,) = run_lloyd(cells.tally, [make_fit("a", init_centers)], StopRule(15))
    assert (
        np.abs(
            fit.centers.T
            - brute_force.run_lloyd_iterations(coords, weights, init_centers, 1, 15)
        ).max()
        < 1e-12
    )
    assert np.median(scan_fractions) < 0.25
    assert (scan_fractions.count(1) > 1) == (cut_cost < 1)


@pytest.mark.usefixtures("either_join")
def test_grid_index_matches_exhaustive_search(frame):
    rng = np.random.default_rng(2)
    centers = rng.uniform([40.4, -74.4], [41.0, -73.6], (60, 2)).tolist()
    tied = [
        ("tied", 9, 40.75, -74.0),
        ("tied", 4, 40.75, -73.75),
        ("tied", 6, 40.75, -73.75),
    ]
    center_rows = [
        *(("many", n, *center) for n, center in enumerate(centers)),
        *tied,
        ("far", 1, -35, 150),
    ]
    coords = rng.uniform([40.45, -74.35], [40.95, -73.65], (3000, 2)).tolist()
    coords += [(40.5 + n / 160, -73.875) for n in range(65)] + [
        (40.9, -73.7),
        (0.0, 0.0),
    ]
    coords += [(None, -74.0), (math.inf, 0.0)]
    rows = [
        (g, *point) for g in ("many", "tied", "far", "absent", None) for point in coords
    ]
    points = frame("g string, lat double, lon double", rows)
    actual, expected = (
        index_cls(frame(CENTERS_SCHEMA, center_rows), ["g"]).attach(
            points, cluster_id="id", distance="km"
        )
        for index_cls in (GridIndex, CenterIndex)
    )
    assert_same_rows(actual, expected)
    assert actual.where("g = 'tied' AND lon = -73.875").select(
        "id"
    ).distinct().collect() == [(4,)]


def test_dispatch_gain_with_grid_index_avoids_python_udfs_and_shuffles_once(
    spark, town_dir
):
    trips = read_trips(spark, town_dir)
    centers = read_trip_layouts(spark, town_dir)
    plan = get_physical_plan(dispatch_gain(trips, centers, search=GridIndex))
    assert not re.search("Python|Arrow|SortMergeJoin|NestedLoop", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
