"""Tests for the zoning study: model fits, metrics, output files and restart behavior."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force, town
from tests.brute_force import get_modification_times, positions, read_json
from tests.comparing import assert_same_rows, run_sql
from zonelab.plain_sql import build_standalone_sql
from zonelab.plans import zoning_study
from zonelab.plans.trip_clusters import cluster_stats, holdout_zoning_gain
from zonelab.vocabulary import PEAKS_FIRST, PERIODS

PICKUP = ["pickup_lat", "pickup_lon"]
CENTROID = ["centroid_lat", "centroid_lon"]


def labeled_trips(data_dir: str):
    return run_sql(data_dir, build_standalone_sql("trips_with_period")).to_pandas()


def standardized_inertia(pickups, centers, k: int) -> float:
    """Return the standardized inertia, asserting it is at most 1.25x the reference median."""
    points = pickups[PICKUP].to_numpy()
    scale = 1 / points.std(axis=0, ddof=1)
    inertia = brute_force.squared_distances(points, centers, scale).min(axis=1).sum()
    assert inertia <= 1.25 * brute_force.median_kmeans_inertia(
        points, np.ones(len(points)), k, scale
    )
    return inertia


def assert_distance_reduction(row, pickups, adaptive_centers, static_centers) -> None:
    adaptive, static = (
        brute_force.nearest_center_distance_km(pickups[PICKUP], c).mean()
        for c in (adaptive_centers, static_centers)
    )
    expected = (adaptive, static, 100 * (static - adaptive) / static)
    assert (row.adaptive_km, row.static_km, row.reduction_pct) == pytest.approx(
        expected
    )


def test_study_fits_publishes_and_scores_every_period(spark, data_dir, trips_of, out):
    trips_dir = trips_of(data_dir)
    report = zoning_study.temporal_zoning(spark, trips_dir, out).toPandas()
    clusters = dict(list(report.sort_values("cluster_id").groupby("time_period")))
    sample = (
        spark.read.parquet(f"{out}/labeled_sample").toPandas().groupby("time_period")
    )
    summary = read_json(out, "routing_summary.json")
    assert summary["static_baseline"] == "AM_PEAK"
    assert [result["period"] for result in summary["results"]] == list(PEAKS_FIRST)

    for period, pickups in labeled_trips(data_dir).groupby("time_period"):
        rows = clusters[period]
        assert list(rows.cluster_id) == list(range(20))
        assert {rows.trip_count.sum()} == set(rows.n) == {len(pickups)}
        means = np.average(
            rows[[*CENTROID, "avg_distance", "avg_fare"]], 0, rows.trip_count
        )
        overall_means = pickups[[*PICKUP, "trip_distance", "fare_amount"]].mean()
        assert means == pytest.approx(list(overall_means))
        standardized_inertia(pickups, rows[CENTROID], 20)
        assert_distance_reduction(
            rows.iloc[0], pickups, rows[CENTROID], clusters["AM_PEAK"][CENTROID]
        )

        centroids = rows[["cluster_id", *CENTROID, "trip_count"]].to_dict("records")
        document = {"period": period, "k": 20, "centroids": centroids}
        assert read_json(out, "layouts", period, "centroids.json") == document
        expected_size = 0.05 * len(pickups)
        assert len(sample.get_group(period)) == pytest.approx(
            expected_size, abs=3.5 * expected_size**0.5
        )

    for row in zoning_study.temporal_zoning_drift(spark, trips_dir, out).collect():
        a = clusters[row.period_a][CENTROID]
        b = clusters[row.period_b][CENTROID]
        bidirectional_km = (
            brute_force.nearest_center_distance_km(a, b).mean()
            + brute_force.nearest_center_distance_km(b, a).mean()
        )
        assert row.drift_km == round(bidirectional_km / 2, 3)


def test_restart_reuses_completed_periods_and_refits_others(
    spark, town_dir, trips_of, out
):
    # Synthetic output of an interrupted run: complete, complete with a different k, and truncated.
    center = '{"cluster_id": 3, "centroid_lat": 40.7, "centroid_lon": -73.9}'
    complete_layout = f'{{"k": 4, "centroids": [{center}]}}'
    existing_layouts = [
        complete_layout,
        complete_layout.replace('"k": 4', '"k": 5'),
        complete_layout[:-2],
    ]
    for period, body in zip(PERIODS, existing_layouts):
        Path(out, "layouts", period).mkdir(parents=True)
        Path(out, "layouts", period, "centroids.json").write_text(body)
    am_peak_mtimes = get_modification_times(out, "layouts", "AM_PEAK")

    trips_dir = trips_of(town_dir)
    first_report = zoning_study.run_zoning_study(
        spark, trips_dir, out, k=4
    ).center_report()
    assert set(first_report.groupBy("time_period", "status").count().collect()) == {
        ("AM_PEAK", "reused", 1),
        *((period, "fitted", 4) for period in PERIODS[1:]),
    }
    assert first_report.where("status = 'reused'").first()[1:5] == (
        3,
        "reused",
        40.7,
        -73.9,
    )
    assert get_modification_times(out, "layouts", "AM_PEAK") == am_peak_mtimes

    outputs = ("layouts", "cluster_stats", "labeled_sample")
    output_mtimes = [get_modification_times(out, name) for name in outputs]
    second_run = zoning_study.run_zoning_study(spark, trips_dir, out, k=4)
    assert set(second_run.reused_periods) == set(PERIODS)
    assert_same_rows(
        second_run.center_report().drop("status"), first_report.drop("status")
    )
    assert [get_modification_times(out, name) for name in outputs] == output_mtimes


def test_period_is_not_marked_complete_when_output_write_fails(
    spark, town_dir, trips_of, out, monkeypatch
):
    def fail_write(*_):
        raise OSError("storage is gone")

    monkeypatch.setattr("zonelab.plans.trip_clusters.replace_partitions", fail_write)
    with pytest.raises(OSError, match="storage is gone"):
        zoning_study.temporal_zoning(spark, trips_of(town_dir), out, k=2)
    assert not Path(out, "layouts").exists()


def test_sweep_publishes_best_k_per_period(spark, town_dir, trips_of, out):
    trips_dir = trips_of(town_dir)
    sweep = zoning_study.temporal_zoning_sweep(spark, trips_dir, out).toArrow()
    rows = sweep.to_pandas().sort_values("k")
    summary = read_json(out, "sweep_summary.json")
    for period, pickups in labeled_trips(town_dir).groupby("time_period"):
        candidates = rows[rows.time_period == period]
        assert list(candidates.k) == [10, 15, 20, 25]
        for row in candidates.itertuples():
            assert row.n == len(pickups)
            inertia = standardized_inertia(pickups, positions(row.centers), row.k)
            assert row.wssse == pytest.approx(inertia)
        (best,) = candidates[candidates.is_best].itertuples()
        assert best.silhouette == candidates.silhouette.max()
        assert read_json(out, "layouts", period, "centroids.json")["k"] == best.k
        assert summary["best_k"][period] == best.k
        assert summary["results"][period] == candidates[
            ["k", "silhouette", "wssse"]
        ].to_dict("records")

    layout_mtimes = get_modification_times(out, "layouts")
    assert_same_rows(zoning_study.temporal_zoning_sweep(spark, trips_dir, out), sweep)
    assert get_modification_times(out, "layouts") == layout_mtimes


def test_holdout_trains_on_first_half_year_and_scores_on_second(spark, town_dir):
    rows = {
        row.time_period: row for row in holdout_zoning_gain(spark, town_dir).collect()
    }
    for period, pickups in labeled_trips(town_dir).groupby("time_period"):
        train_df = pickups[pickups.pickup_month <= 6]
        test_df = pickups[pickups.pickup_month > 6]
        row, centers = rows[period], positions(rows[period].centers)
        assert (row.train_trips, row.test_trips) == (len(train_df), len(test_df))
        standardized_inertia(train_df, centers, 20)
        assert_distance_reduction(
            row, test_df, centers, positions(rows["AM_PEAK"].centers)
        )


def test_single_or_duplicate_trips_form_one_cluster_with_null_gain_without_baseline(
    spark, trips_of, tmp_path
):
    rows = [town.make_trip(datetime(2015, 1, 1, 12)), *[town.make_trip(time=None)] * 5]
    data_dir = town.write_tables(tmp_path, {"raw_trips": rows})
    report = zoning_study.temporal_zoning(spark, trips_of(data_dir))
    metrics = report.select("time_period", "trip_count", "adaptive_km", "static_km")
    assert sorted(metrics.collect()) == [
        ("MIDDAY", 1, 0, None),
        ("NIGHT", 5, 0, None),
    ]
    (holdout,) = holdout_zoning_gain(spark, data_dir).collect()
    assert (holdout.train_trips, holdout.test_trips, holdout.reduction_pct) == (
        1,
        0,
        None,
    )


def test_empty_input_returns_no_zones(spark, empty_dir, trips_of):
    for job in (zoning_study.temporal_zoning, zoning_study.temporal_zoning_sweep):
        assert job(spark, trips_of(empty_dir)).collect() == []
    assert holdout_zoning_gain(spark, empty_dir).collect() == []


def test_holdout_trips_do_not_leak_into_training(spark, town_dir, tmp_path):
    rows = (
        town.tables()["raw_trips"]
        + [town.make_trip(datetime(2015, 7, 1, 8), (0, 8))] * 500
    )
    modified_dir = town.write_tables(tmp_path, {"raw_trips": rows})
    before, after = (
        holdout_zoning_gain(spark, d).toArrow() for d in (town_dir, modified_dir)
    )
    training_columns = ["time_period", "train_trips", "centers"]
    assert_same_rows(before.select(training_columns), after.select(training_columns))
    assert (
        sum(after["test_trips"].to_pylist())
        == sum(before["test_trips"].to_pylist()) + 500
    )


def test_sampled_trips_are_assigned_to_nearest_center(spark, sample_dir, out):
    cluster_stats(spark, sample_dir, out)
    sample = (
        spark.read.parquet(f"{out}/labeled_sample").toPandas().groupby("time_period")
    )
    layouts = (
        run_sql(sample_dir, build_standalone_sql("trip_layouts"))
        .to_pandas()
        .sort_values("cluster_id")
    )
    for period, pickups in labeled_trips(sample_dir).groupby("time_period"):
        sampled_trips = sample.get_group(period)
        centers = layouts[layouts.time_period == period]
        scale = 1 / pickups[PICKUP].std().to_numpy()
        nearest_indices = brute_force.squared_distances(
            sampled_trips[PICKUP], centers[CENTROID], scale
        ).argmin(axis=1)
        assert list(sampled_trips.cluster_id) == list(
            centers.cluster_id.iloc[nearest_indices]
        )
