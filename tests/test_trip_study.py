"""Tests for the end-to-end trip study, its individual stages and forecasts from its saved models."""

from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest

from tests import brute_force, town
from tests.brute_force import get_modification_times, positions, read_json
from tests.comparing import assert_same_rows, is_close, run_sql
from zonelab.__main__ import build_parser
from zonelab.operators.regression import ERROR_FIGURES, FEATURES, load_model, predict
from zonelab.plain_sql import build_standalone_sql
from zonelab.plans import trip_study
from zonelab.plans.demand_models import (
    BOOSTED,
    PREDICTION_COLUMNS,
    EVALUATION_FILE,
    demand_model_evaluation,
    saved_model_forecast,
)
from zonelab.plans.trip_study import trip_study_run
from zonelab.sources.inputs import DataDirWithOutputs
from zonelab.sources.tables import read_table


@pytest.fixture(scope="module")
def study(spark, town_dir, tmp_path_factory) -> SimpleNamespace:
    """Return the results of rerunning the study over the partial output of a failed run."""
    out = str(tmp_path_factory.mktemp("study"))

    def failing_stage(*_):
        raise OSError("storage is gone")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        for stage in ("zones", "hubs", "models"):
            patch.setitem(trip_study.STAGES, stage, failing_stage)
        trip_study_run(spark, town_dir, out)
    rows = trip_study_run(spark, town_dir, out).toArrow().to_pylist()
    no_feed_dir = str(tmp_path_factory.mktemp("no_feed"))
    return SimpleNamespace(
        out=out, no_feed=no_feed_dir, rows={r["time_period"]: r for r in rows}
    )


def test_gain_and_drift_per_period_match_brute_force(town_dir, study):
    trips = run_sql(town_dir, build_standalone_sql("trips_with_period")).to_pandas()
    cell_periods = run_sql(town_dir, build_standalone_sql("heat_layers"))[
        "time_period"
    ].to_pylist()
    baseline = positions(study.rows["AM_PEAK"]["centers"])
    reductions = [
        row["reduction_pct"]
        for period, row in study.rows.items()
        if period != "AM_PEAK"
    ]
    assert set(study.rows) == set(trips.time_period)

    for period, pickups in trips.groupby("time_period"):
        row, points = study.rows[period], pickups[["pickup_lat", "pickup_lon"]]
        centers = positions(row["centers"])
        adaptive_km, static_km = (
            brute_force.nearest_center_distance_km(points, c).mean()
            for c in (centers, baseline)
        )
        forward_km = brute_force.nearest_center_distance_km(centers, baseline)
        reverse_km = brute_force.nearest_center_distance_km(baseline, centers)
        expected = {
            "n": len(pickups),
            "heat_cells": cell_periods.count(period),
            "adaptive_km": adaptive_km,
            "static_km": static_km,
            "reduction_pct": 100 * (static_km - adaptive_km) / static_km,
            "headline_pct": np.mean(reductions),
            "drift_km": round((forward_km.mean() + reverse_km.mean()) / 2, 3),
        }
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert sum(center["trips"] for center in row["centers"]) == len(pickups)


def test_rerun_after_failure_completes_all_outputs_without_duplicates(
    spark, town_dir, study
):
    jobs = (
        "trips_with_period",
        "zone_demand",
        "od_matrix",
        "pagerank_hubs",
        "demand_overview",
    )
    trips, demand, routes, hubs, overview = (
        run_sql(town_dir, build_standalone_sql(job)) for job in jobs
    )
    assert read_table(spark, f"{study.out}/cleaned_trips").count() == len(trips)
    assert len(read_json(study.out, "demand_overview.json")) == len(overview)
    assert len(read_json(study.out, "zone_drift.json")) == 16
    assert {
        r["time_period"]: r for r in read_json(study.out, "trip_study.json")
    } == study.rows

    for row in study.rows.values():
        assert (row["demand_rows"], row["od_rows"]) == (len(demand), len(routes))
        assert is_close(
            row["hubs"], hubs.sort_by([("pagerank", "descending")]).to_pylist()
        )
        assert row["hubs"] == read_json(study.out, "pagerank_hubs.json")
        row_counts = [(model["model"], model["total_rows"]) for model in row["models"]]
        assert row_counts == [(name, len(demand)) for name in PREDICTION_COLUMNS]


@pytest.mark.parametrize(
    ("stage", "job"), [("heat", "heat_layers"), ("hubs", "pagerank_hubs")]
)
def test_single_stage_runs_without_source_feed(spark, town_dir, study, stage, job):
    result = trip_study_run(spark, study.no_feed, study.out, stage)
    assert_same_rows(result, run_sql(town_dir, build_standalone_sql(job)))


def test_rerun_on_unchanged_input_skips_all_stages(spark, town_dir, study, monkeypatch):
    monkeypatch.setattr(trip_study, "STAGES", dict.fromkeys(trip_study.STAGES))
    rows = trip_study_run(spark, town_dir, study.out).toArrow().to_pylist()
    assert {row["time_period"]: row for row in rows} == study.rows


def test_saved_model_metrics_match_their_predictions(spark, town_dir, study, out):
    result = demand_model_evaluation(
        spark, DataDirWithOutputs(study.no_feed, study.out), out
    )
    demand = run_sql(town_dir, build_standalone_sql("zone_demand"))
    report = read_json(out, EVALUATION_FILE)
    assert [entry["model"] for entry in report] == list(PREDICTION_COLUMNS)
    for entry, study_metrics in zip(report, study.rows["NIGHT"]["models"]):
        predictions = result.where(result.model == entry["model"])
        assert_same_rows(predictions.select(demand.column_names), demand)
        holdout = predictions.where("is_eval").toPandas()
        expected = pytest.approx(
            brute_force.regression_metrics(holdout.trip_count, holdout.prediction)
        )
        assert predictions.select(*ERROR_FIGURES).distinct().collect() == [expected]
        assert [entry[metric] for metric in ERROR_FIGURES] == expected
        assert entry["r2_score"] == pytest.approx(study_metrics["r2_score"])


def test_stale_zone_layouts_are_not_reused(spark, sparse_dir, tmp_path):
    # Simulate layouts left by a run on other trips. The sparse dataset has no morning trips.
    body = '{"k": 20, "centroids": [{"cluster_id": 0, "centroid_lat": 40, "centroid_lon": -73}]}'
    for period in ("AM_PEAK", "NIGHT"):
        (tmp_path / "layouts" / period).mkdir(parents=True)
        (tmp_path / "layouts" / period / "centroids.json").write_text(body)

    trip_study_run(spark, sparse_dir, str(tmp_path), "trips")
    rows = trip_study_run(spark, sparse_dir, str(tmp_path), "zones").collect()
    trip_counts = {
        row.time_period: sum(center.trips for center in row.centers) for row in rows
    }
    assert trip_counts == {"MIDDAY": 40, "PM_PEAK": 1, "NIGHT": 60}
    assert {(row.static_km, row.headline_pct, row.drift_km) for row in rows} == {
        (None,) * 3
    }


def test_trip_with_null_timestamp_produces_no_hubs_or_models(spark, tmp_path):
    data_dir = town.write_tables(tmp_path, {"raw_trips": [town.make_trip(time=None)]})
    (row,) = trip_study_run(spark, data_dir).collect()
    assert (row[:3], row[-4:]) == (("NIGHT", 1, 0), (0, 0, [], []))
    assert saved_model_forecast(spark, data_dir).collect() == []


def test_empty_input_produces_no_results(spark, empty_dir):
    assert trip_study_run(spark, empty_dir).collect() == []


def test_invalid_stages_and_months_are_rejected(spark, town_dir):
    with pytest.raises(ValueError, match="no 'maps'"):
        trip_study_run(spark, town_dir, stage="maps")
    with pytest.raises(ValueError, match="not 13"):
        saved_model_forecast(spark, town_dir, month=13)
    assert (
        build_parser()
        .parse_args(["saved_model_forecast", "data", "--month", "3"])
        .month
        == 3
    )


def test_forecast_runs_without_source_feed_and_leaves_models_unchanged(
    spark, town_dir, study, out
):
    mtimes_before = get_modification_times(study.out, "models")
    forecast = saved_model_forecast(
        spark, DataDirWithOutputs(study.no_feed, study.out), out, month=6
    )
    forecast_pdf = forecast.toPandas()
    assert get_modification_times(study.out, "models") == mtimes_before

    demand = run_sql(town_dir, build_standalone_sql("zone_demand")).to_pandas()
    counts = {tuple(row[:5]): row.trip_count for row in demand.itertuples(index=False)}
    slots = product({key[:2] for key in counts}, range(24), range(1, 8))
    keys = sorted((*cell, hour, weekday, 6) for cell, hour, weekday in slots)
    assert sorted(row[:6] for row in forecast.collect()) == [
        (*k, counts.get(k)) for k in keys
    ]

    weights = {
        w["processed_input"]: w["weight"] for w in read_json(out, "linear_weights.json")
    }
    expected = weights["intercept"] + forecast_pdf[list(FEATURES)] @ [
        weights[name] for name in FEATURES
    ]
    assert list(forecast_pdf.linear_prediction) == pytest.approx(list(expected))
    assert np.isfinite(forecast_pdf[list(PREDICTION_COLUMNS.values())]).all(axis=None)
    importances = (
        read_json(folder, "feature_importance.json") for folder in (out, study.out)
    )
    assert is_close(*importances)


def test_forecast_month_wraps_from_december_to_january(spark, town_dir, study):
    forecast = saved_model_forecast(spark, DataDirWithOutputs(town_dir, study.out))
    assert forecast.select("pickup_month").distinct().collect() == [(1,)]


def test_predict_handles_missing_values_and_column_name_collisions(frame, study):
    schema = ", ".join(
        f"{name} double" for name in (*FEATURES, "features", "prediction")
    )
    df = frame(
        schema, [(hour, 2, 6, 40.63, -73.95, 7, -1) for hour in (8, None, np.nan)]
    )
    model = load_model(study.out, BOOSTED)
    (expected,) = model.transform(
        df.where("pickup_hour = 8").select(*FEATURES)
    ).collect()
    scored = [row[-2:] for row in predict(model, df).collect()]
    assert scored == [(7, expected.prediction), (7, None), (7, None)]
