"""Tests for scalar SQL expressions and executor-side helpers."""

import math
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from zonelab.functions import calendar, geo, labels, vectors
from zonelab.functions.registry import register_functions


@pytest.fixture
def evaluate(frame):
    """Evaluate a SQL expression over the values of a column named ``v``."""

    def evaluate_expr(sql: str, data_type: str, values) -> list:
        return [
            row[0]
            for row in frame(f"v {data_type}", zip(values)).selectExpr(sql).collect()
        ]

    return evaluate_expr


def test_periods_change_at_hour_boundaries_and_default_to_night(evaluate):
    hours = [0, 6, 7, 9, 10, 15, 16, 19, 20, 23, None, 99]
    expected = (
        ["NIGHT"] * 2
        + ["AM_PEAK"] * 2
        + ["MIDDAY"] * 2
        + ["PM_PEAK"] * 2
        + ["NIGHT"] * 4
    )
    assert evaluate(calendar.time_period_of("v"), "bigint", hours) == expected


def test_periods_can_be_redefined(evaluate):
    expr = calendar.time_period_of("v", {"LUNCH": (12, 13)})
    assert evaluate(expr, "int", [8, 12, 13, 14]) == [
        "NIGHT",
        "LUNCH",
        "LUNCH",
        "NIGHT",
    ]


def test_day_of_week_maps_to_name_and_day_type(evaluate):
    days = [1, 2, 6, 7, None]
    assert evaluate(calendar.weekday_name("v"), "int", days) == [
        "Sun",
        "Mon",
        "Fri",
        "Sat",
        None,
    ]
    day_types = ["WEEKEND", "WEEKDAY", "WEEKDAY", "WEEKEND", None]
    assert evaluate(calendar.day_type("v"), "int", days) == day_types


def test_timestamp_in_dst_gap_preserves_wall_clock_time(evaluate):
    times = [datetime(2024, 3, 10, 2, 59, 59)]
    assert evaluate(calendar.truncate_to_hour("v"), "timestamp_ntz", times) == [
        datetime(2024, 3, 10, 2)
    ]
    assert evaluate(calendar.week_start("v"), "timestamp_ntz", times) == [
        date(2024, 3, 4)
    ]


def test_in_year_respects_year_boundaries(evaluate):
    times = [
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2025, 1, 1),
        None,
    ]
    result = evaluate(calendar.in_year("v", 2024), "timestamp_ntz", times)
    assert result == [False, True, False, None]


def test_parse_zone_id_accepts_only_plain_integers(evaluate):
    valid = {"41": 41, " 41 ": 41, "0041": 41, "+41": 41, "-1": -1, "0" * 30 + "7": 7}
    # Synthetic examples of the malformed values found in the feed.
    invalid = [
        "",
        " ",
        "n/a",
        "41.0",
        "4 1",
        "41\n",
        "\t41",
        "４１",
        "9" * 24,
        "+",
        "x" * 3000,
        None,
    ]
    parsed = evaluate(labels.parse_zone_id("v"), "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_labels_are_escaped_and_unmapped_labels_pass_through(evaluate):
    names = {"it's": "back\\slash '15"}
    result = evaluate(labels.display_name("v", names), "string", ["it's", "x"])
    assert result == [*names.values(), "x"]
    assert evaluate(labels.label_position("v", "ba"), "string", "abc") == [2, 1, 0]


def test_snap_to_grid_matches_decimal_rounding_at_and_near_cell_boundaries(evaluate):
    boundaries = [n / 1000 for n in range(-74995, 41000, 10)]
    values = [
        math.nextafter(boundary, toward)
        for boundary in boundaries
        for toward in (-180, boundary, 180)
    ]
    assert all(
        evaluate(f"{geo.snap_to_grid('v')} <=> round(v, 2)", "double", [*values, None])
    )
    assert evaluate(geo.snap_to_grid("v"), "double", [40.755, -73.995]) == [
        40.76,
        -74.0,
    ]


def test_cell_labels_have_no_trailing_zeros(evaluate):
    result = evaluate(geo.cell_label("v", "-74D"), "double", [40.7, 40.05, 40.0])
    assert result == ["40.7,-74", "40.05,-74", "40,-74"]


def test_haversine_matches_known_distances(evaluate):
    distances = evaluate(
        geo.haversine_km("0D", "0D", "0D", "v"), "double", [0, 1, 180, None]
    )
    assert distances == [
        0,
        pytest.approx(111.194927),
        pytest.approx(20015.086796),
        None,
    ]


def test_city_plane_projection_round_trips(frame):
    y, x = geo.CITY_PLANE.project(F.col("lat"), F.col("lon"))
    point = frame("lat double, lon double", [(40.85, -73.85)])
    result = point.select(y, x, *geo.CITY_PLANE.unproject(y, x)).first()
    assert result == pytest.approx((*brute_force.KM_PER_DEGREE / 10, 40.85, -73.85))


def test_registered_functions_can_be_called_from_sql(spark):
    register_functions(spark)
    result = spark.sql("""
        SELECT period_of(8), day_type(7), parse_zone_id(' 07'), snap_to_grid(40.755D),
               round(haversine_km(40.76, -73.98, 40.75, -73.99), 6)""").first()
    assert tuple(result) == ("AM_PEAK", "WEEKEND", 7, 40.76, 1.394962)


lattice = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=30
)


@given(points=lattice, centers=lattice)
@settings(deadline=None, database=None)
def test_find_nearest_centers_breaks_ties_by_lowest_index(points, centers):
    distance_fn = vectors.scaled_squared_distance(1, 1)
    indices, squared = vectors.find_nearest_centers(
        np.array(points, float).T, np.array(centers, float).T, distance_fn
    )
    pairwise_squared = brute_force.squared_distances(points, centers, 1)
    assert indices.tolist() == pairwise_squared.argmin(axis=1).tolist()
    assert squared.tolist() == pairwise_squared.min(axis=1).tolist()


def test_chord_based_distances_match_haversine_across_tiles():
    rng = np.random.default_rng(0)
    points, centers = (
        rng.uniform((-90, -180), (90, 180), (count, 2)) for count in (1000, 400)
    )
    result = vectors.nearest_km(
        vectors.to_unit_vectors(*points.T), vectors.to_unit_vectors(*centers.T)
    )
    assert result == pytest.approx(
        brute_force.nearest_center_distance_km(points, centers), rel=1e-10
    )


def test_null_and_empty_layouts_have_no_sites():
    site = {"lat": 0.0, "lon": 90.0}
    layouts = pa.array([[site], [site, site], None, [], [site]]).slice(1)
    assert [sites.shape[1] for sites in vectors.sites_on_sphere(layouts)] == [
        2,
        0,
        0,
        1,
    ]
