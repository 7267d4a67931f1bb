"""Tests for nearest-center lookup, dispatch gain and layout drift."""

import math

import numpy as np
import pytest

from tests import town
from tests.brute_force import nearest_center_distance_km
from tests.comparing import run_sql
from zonelab.functions.geo import Plane
from zonelab.jobs import JOBS
from zonelab.operators.clustering.membership import center_loads
from zonelab.operators.dispersion import dispersion
from zonelab.operators.drift import drift_report, pack_sites
from zonelab.operators.gain import dispatch_gain, weighted_gain, with_report_summary
from zonelab.operators.nearest import CenterIndex, with_plane_scales
from zonelab.plain_sql import build_standalone_sql
from zonelab.plans import dispatch

CENTERS_SCHEMA = (
    "time_period string, cluster_id bigint, centroid_lat double, centroid_lon double"
)
TRIPS_SCHEMA = "time_period string, pickup_lat double, pickup_lon double"
KM_PER_DEGREE = 111.194927

# Sixteen sites at one latitude and their exact midpoints. Ties go to the western (lower ID) site.
SITES = [(40.75, -74.25 + step / 32) for step in range(16)]
MIDPOINTS = [(lat, lon + 1 / 64) for lat, lon in SITES[:-1]]


def search(index: CenterIndex, trips):
    return index.attach(
        trips, "pickup_lat", "pickup_lon", cluster_id="center", distance="km"
    )


@pytest.mark.usefixtures("either_join")
def test_lookup_breaks_ties_by_lowest_id_and_returns_null_for_missing_inputs(frame):
    centers = frame(
        CENTERS_SCHEMA,
        [("A", 9, 0, 1), ("A", 4, 0, 1), ("A", 1, 0, 5), ("B", 2, 0, -179)],
    )
    pickups = [("A", 0, 0), ("B", 0, 179)]
    pickups += [("C", 0, 0), (None, 0, 0), ("A", None, 0), ("A", 0, math.nan)]
    trips = frame(
        f"no int, {TRIPS_SCHEMA}", [(i, *pickup) for i, pickup in enumerate(pickups)]
    )
    result = search(CenterIndex(centers, ["time_period"]), trips)
    assert [row[-2:] for row in sorted(result.collect())] == [
        (4, pytest.approx(KM_PER_DEGREE)),
        (2, pytest.approx(2 * KM_PER_DEGREE)),
        *[(None, None)] * 4,
    ]


@pytest.mark.usefixtures("either_join")
def test_planar_index_ignores_axis_with_zero_scale(frame):
    centers = with_plane_scales(
        frame(CENTERS_SCHEMA, [("A", 1, 2, 0), ("A", 2, 1, 50)]), Plane(0, 0, 3.0, 0.0)
    )
    index = CenterIndex(centers, ["time_period"], flat=True)
    assert search(index, frame(TRIPS_SCHEMA, [("A", 0, 0)])).first().center == 2


@pytest.mark.parametrize("count", [1, 32, 70, 600])
def test_lookup_matches_brute_force_across_layout_sizes(frame, count):
    rng = np.random.default_rng(count)
    pickups, sites = (
        rng.uniform((40.5, -74.3), (40.9, -73.7), (n, 2)) for n in (200, count)
    )
    rows = [("A", -i, *site) for i, site in enumerate(sites)]
    centers = frame(CENTERS_SCHEMA, [*rows, ("B", 7, *sites[0])])
    trips = frame(
        TRIPS_SCHEMA,
        [("A", *point) for point in (*pickups, *sites)] + [("B", *sites[0])],
    )
    result = search(CenterIndex(centers, ["time_period"]), trips).collect()
    assert [row.km for row in result[:200]] == pytest.approx(
        nearest_center_distance_km(pickups, sites), rel=1e-9
    )
    assert [row[-2:] for row in result[200:]] == [(-i, 0) for i in range(count)] + [
        (7, 0)
    ]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(("layouts", "size"), [(1, 16), (17, 16), (1, 600), (17, 600)])
def test_midpoints_are_assigned_to_lower_id_regardless_of_center_count(
    frame, layouts, size
):
    sites = SITES + [(41, -74 + step / 999) for step in range(size - len(SITES))]
    rows = [
        (str(layout_id), i, *site)
        for layout_id in range(layouts)
        for i, site in enumerate(sites)
    ]
    centers = frame(CENTERS_SCHEMA, rows)
    trips = frame(TRIPS_SCHEMA, [("0", *point) for point in MIDPOINTS])
    result = search(CenterIndex(centers, ["time_period"]), trips)
    assert [row.center for row in sorted(result.collect())] == list(range(15))

    points = trips.selectExpr(
        "time_period", "pickup_lat lat", "pickup_lon lon", "1 AS trips"
    )
    loads = center_loads(points, centers, ["time_period"]).where("points > 0")
    assert dict(loads.select("cluster_id", "trip_count").collect()) == dict.fromkeys(
        range(15), 1
    )


@pytest.mark.usefixtures("either_join")
def test_jobs_assign_midpoints_to_lower_id(spark, tmp_path):
    layout_key = ("all", "yellow_2015", "AM_PEAK")
    tables = {
        "dispatch_centers": [(*layout_key, i, *site) for i, site in enumerate(SITES)],
        "raw_trips": [
            town.make_trip(pickup_latitude=y, pickup_longitude=x) for y, x in MIDPOINTS
        ],
    }
    data_dir = town.write_tables(tmp_path, tables)
    ids = list(range(15))
    assert [
        r.adaptive_id for r in sorted(JOBS["nearest_center"](spark, data_dir).collect())
    ] == ids
    assert JOBS["layout_silhouette"](spark, data_dir).first().clusters == 15
    for job in ("cluster_stats", "stream_layout_refit"):
        counts = (
            JOBS[job](spark, data_dir)
            .where("trip_count > 0")
            .select("cluster_id", "trip_count")
        )
        assert dict(counts.collect()) == dict.fromkeys(ids, 1)


def test_gain_can_be_negative_zero_or_null(frame):
    centers = frame(
        CENTERS_SCHEMA,
        [("AM_PEAK", 0, 0, 0), ("MIDDAY", 0, 0, 3), ("PM_PEAK", 0, 0, 3)],
    )
    trips = frame(
        TRIPS_SCHEMA,
        [("AM_PEAK", 1, 1), ("MIDDAY", 0, 1), ("PM_PEAK", 0, 0), ("NIGHT", 0, 0)],
    )
    gains = {
        row.time_period: row.reduction_pct
        for row in dispatch_gain(trips, centers).collect()
    }
    assert gains == {
        "AM_PEAK": 0,
        "MIDDAY": pytest.approx(-100),
        "PM_PEAK": 0,
        "NIGHT": None,
    }


def test_headline_pct_excludes_baseline_and_null_gains(frame):
    rows = [("AM_PEAK", 0), ("MIDDAY", 3), ("PM_PEAK", 9), ("NIGHT", None)]
    gains = frame("time_period string, reduction_pct double", rows)
    report = with_report_summary(gains.selectExpr("*", "'AM_PEAK' AS static_baseline"))
    assert {row.headline_pct for row in report.collect()} == {6}


def test_submillimeter_distances_yield_zero_gain(frame):
    centers = frame(CENTERS_SCHEMA, [("AM_PEAK", 0, 1e-11, 0), ("NIGHT", 0, 3e-11, 0)])
    points = frame(
        "period string, lat double, lon double, trips bigint", [("NIGHT", 0, 0, 5)]
    )
    row = weighted_gain(
        points, centers.withColumnRenamed("time_period", "period"), []
    ).first()
    assert (row.adaptive_km, row.static_km, row.gain_pct) == (0, 0, 0)


def test_drift_averages_both_directions_and_flags_first_largest_pair(frame):
    sites = [
        ("AM_PEAK", 0, 0, 0),
        ("PM_PEAK", 0, 0, 0),
        ("NIGHT", 0, 0, 0),
        ("NIGHT", 1, 0, 1),
    ]
    centers = frame(CENTERS_SCHEMA, sites).selectExpr(
        "*", "time_period AS period", "1 AS plan"
    )
    rows = drift_report(pack_sites(centers, ["plan"]), ["plan"]).collect()
    assert len(rows) == 9
    for row in rows:
        has_drift = (row.period_a == "NIGHT") != (row.period_b == "NIGHT")
        assert row.drift_km == (27.799 if has_drift else 0)
        assert row.is_largest == ((row.period_a, row.period_b) == ("AM_PEAK", "NIGHT"))


def test_entropy_is_zero_for_single_point_and_one_for_uniform_weights(frame):
    weights = [("even", 1), ("even", 1), ("skewed", 3), ("skewed", 1), ("single", 7)]
    points = frame("era string, trips bigint", weights).selectExpr(
        "*", "0D AS lat", "0D AS lon", "'Uptown' AS borough"
    )
    entropy = {row.era: row.entropy for row in dispersion(points, ["era"]).collect()}
    assert entropy == pytest.approx({"even": 1, "skewed": 0.811278, "single": 0})


def test_sampled_gain_is_within_five_standard_errors(spark, data_dir):
    exact = (
        run_sql(data_dir, build_standalone_sql("nearest_center"))
        .to_pandas()
        .groupby("time_period")
    )
    rows = dispatch.sampled_dispatch_gain(spark, data_dir).collect()
    assert {row.time_period: row.n for row in rows} == exact.size().to_dict()
    for row in rows:
        assert abs(row.sample_n - 0.05 * row.n) <= 5 * math.sqrt(0.05 * row.n)
        for metric in ("adaptive_km", "static_km"):
            distances = exact.get_group(row.time_period)[metric]
            if distances.isna().all():
                assert row[metric] is row.reduction_pct is None
            else:
                standard_error = distances.std() / math.sqrt(row.sample_n)
                assert abs(row[metric] - distances.mean()) <= 5 * standard_error
