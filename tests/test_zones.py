"""Tests for centroids and the spatial join, using geometries with known results."""

import math
import random
from fractions import Fraction

import pytest

from tests.town import ZONES, box, to_lon_lat, make_ring
from zonelab.operators.zones import ZoneIndex, merged_centroids, shape_centroids
from zonelab.sources.schemas import INPUT_SCHEMAS


@pytest.fixture
def zones_around(frame):
    """Return a function listing the sorted IDs of the shapes that contain each town grid point."""

    def find_containing_zones(zones, points, **options) -> list[list[int]]:
        point_rows = [
            (point_id, *to_lon_lat(*point)) for point_id, point in enumerate(points)
        ]
        points_df = frame("no int, lon double, lat double", point_rows)
        index = ZoneIndex(frame(INPUT_SCHEMAS["taxi_zones"], zones), **options)
        matches = [[] for _ in points]
        for row in index.join(points_df, "lat", "lon").collect():
            matches[row.no].append(row.zone_id)
        return [sorted(ids) for ids in matches]

    return find_containing_zones


def test_centroids_are_area_weighted(frame):
    rows = shape_centroids(frame(INPUT_SCHEMAS["taxi_zones"], ZONES)).collect()
    centroids = {row.zone_id: (row.lon, row.lat) for row in rows}
    assert sorted(row.zone_id for row in rows) == [1, 2, 3, 4, 5, 5, 6, 6]
    assert centroids[1] == pytest.approx(to_lon_lat(61 / 30, 61 / 30), abs=1e-13)
    assert centroids[2] == pytest.approx(to_lon_lat(1.5, 1.5), abs=1e-13)
    assert centroids[3] == pytest.approx(to_lon_lat(4 + 5 / 3, 5 / 3), abs=1e-13)
    assert centroids[4] == pytest.approx(to_lon_lat(12.5 / 5, 29.5 / 5), abs=1e-13)


def test_shapes_with_same_id_merge_into_area_weighted_centroid(frame):
    shapes = [
        ("9", "a", None, [[box(0, 0, 1, 1)]]),
        ("9", "b", None, [[box(2, 0, 5, 1)]]),
    ]
    (zone,) = merged_centroids(frame(INPUT_SCHEMAS["taxi_zones"], shapes)).collect()
    assert (zone.shapes, zone.lon, zone.lat) == pytest.approx(
        (2, *to_lon_lat(11 / 4, 0.5)), abs=1e-12
    )


@pytest.mark.usefixtures("either_join")
def test_spatial_join_excludes_boundaries_and_holes_and_matches_all_overlaps(
    zones_around,
):
    expected = {
        (0.5, 1): [1],
        (1.5, 1.5): [2],
        (0, 2): [],
        (1, 1): [],
        (1.5, 2): [],
        (4, 1): [],
        (7, 3): [],
        (5, 2): [3],
        (6, 2): [],
        (2.5, 3): [1],
        (4.5, 2.5): [3],
        (4, 3): [6, 6],
        (3.5, 3): [1, 6, 6],
        (0.5, 5.5): [4],
        (1.5, 5.5): [],
        (6.5, 6.5): [5, 5],
        (6, 6.5): [5],
        (1e12, math.nan): [],
    }
    assert dict(zip(expected, zones_around(ZONES, list(expected)))) == expected


def test_distinct_index_deduplicates_zone_ids(zones_around):
    points = [(6.5, 6.5), (6, 6.5), (7.5, 6.5), (6, 7), (3.5, 3)]
    assert zones_around(ZONES, points, distinct=True) == [[5], [5], [5], [], [1, 6]]


def _is_inside_polygon(vertices, point) -> bool:
    """Check strict point-in-polygon containment by winding number, using exact arithmetic."""
    x, y = map(Fraction, point)
    winding_number = 0
    for (x1, y1), (x2, y2) in zip(vertices, [*vertices[1:], vertices[0]]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and (x - x1) * (x - x2) + (y - y1) * (y - y2) <= 0:
            return False
        winding_number += (y1 <= y < y2 and cross > 0) - (y2 <= y < y1 and cross < 0)
    return winding_number != 0


def test_jagged_polygon_matches_exact_arithmetic_at_every_lattice_point(zones_around):
    rng = random.Random(3)
    north_vertices = [(x, rng.randint(1, 8)) for x in range(24)]
    vertices = north_vertices + [(x, -rng.randint(0, 8)) for x in reversed(range(24))]
    points = [(x / 2, y / 2) for x in range(-1, 49) for y in range(-17, 18)]
    matches = zones_around([("1", None, None, [[make_ring(*vertices)]])], points)
    assert matches == [
        [1] if _is_inside_polygon(vertices, point) else [] for point in points
    ]
