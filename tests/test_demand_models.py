"""Test demand models on synthetic data with a northward trend, a rush hour and one hotspot."""

import json
import subprocess
import sys
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests import brute_force, town
from tests.brute_force import read_json
from tests.comparing import assert_same_rows, is_close, run_sql
from zonelab.operators.regression import FEATURES, predict, split_demand
from zonelab.plain_sql import build_standalone_sql
from zonelab.plans import demand_models
from zonelab.runtime import run_concurrently

# Trains a small boosted-tree model with the given core and partition counts and prints predictions.
BOOSTING_SCRIPT = """
import sys
from zonelab.operators.regression import fit_boosted, predict
from zonelab.settings import session_builder

cores, partitions = sys.argv[1:]
spark = session_builder().master(f"local[{cores}]").getOrCreate()
rows = spark.range(0, 45_000, 1, int(partitions)).selectExpr(
    "id % 24 AS pickup_hour", "id % 7 AS pickup_dow", "id % 11 AS pickup_month",
    "id % 25 / 100 AS lat_bucket", "id % 13 / 100 AS lon_bucket",
    "id % 24 + pmod(hash(id), 50) AS trip_count",
)
print([row.prediction for row in predict(fit_boosted(rows, trees=3), rows).take(300)])
"""


def make_synthetic_trips() -> list[dict]:
    rows = []
    for x, y, month, day, hour in product(
        range(5), range(5), (2, 7, 11), (1, 2), (3, 8, 13, 22)
    ):
        count = 1 + 2 * y + 6 * (hour == 8) + 40 * ((x, y) == (2, 2))
        rows += [town.make_trip(datetime(2015, month, day, hour), (x, y))] * count
    return [*rows, town.make_trip(time=None), town.make_trip(fare_amount=None)]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    return town.write_tables(
        tmp_path_factory.mktemp("planted"), {"raw_trips": make_synthetic_trips()}
    )


@pytest.fixture(scope="module")
def boosted(spark, planted_dir, tmp_path_factory) -> SimpleNamespace:
    """Return the results of the boosted-tree jobs, run concurrently because training is slow."""
    out = str(tmp_path_factory.mktemp("comparison"))
    spike_tables = {
        "raw_trips": make_synthetic_trips()
        + [town.make_trip(datetime(2015, 11, 1, 3), (0, 0))] * 900
    }
    spike_dir = town.write_tables(tmp_path_factory.mktemp("busier"), spike_tables)
    jobs = {
        "comparison": lambda: demand_models.demand_model_comparison(
            spark, planted_dir, out
        ),
        "predictions": lambda: demand_models.demand_boosted(spark, planted_dir),
        "importances": lambda: demand_models.feature_importance(spark, planted_dir),
        "forecast": lambda: demand_models.demand_forecast_ahead(spark, planted_dir),
        "busier_forecast": lambda: demand_models.demand_forecast_ahead(
            spark, spike_dir
        ),
    }
    return SimpleNamespace(
        out=out, **dict(zip(jobs, run_concurrently(spark, *jobs.values())))
    )


def to_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(FEATURES)].to_numpy(float)


def mean_squared_error(pdf: pd.DataFrame) -> float:
    return ((pdf.prediction - pdf.trip_count) ** 2).mean()


def test_linear_model_matches_elastic_net_and_weights_reproduce_predictions(
    spark, planted_dir
):
    result = demand_models.demand_linear(spark, planted_dir)
    demand = run_sql(planted_dir, build_standalone_sql("zone_demand"))
    assert_same_rows(result.drop("is_eval", "prediction"), demand)

    pdf = result.toPandas()
    train = pdf[~pdf.is_eval]
    assert abs(pdf.is_eval.sum() - 0.2 * len(pdf)) <= 2 * len(pdf) ** 0.5
    expected = brute_force.elastic_net_predictions(
        to_feature_matrix(train), train.trip_count.to_numpy()
    )
    assert list(train.prediction) == pytest.approx(expected, abs=0.01)

    ranked = demand_models.linear_weights(spark, planted_dir).collect()
    weights = {row.processed_input: row.weight for row in ranked}
    assert [row.weight_rank for row in ranked] == [1, 2, 3, 4, 5, 6]
    assert list(weights.values()) == sorted(weights.values(), key=abs, reverse=True)
    recomputed = weights["intercept"] + to_feature_matrix(pdf) @ [
        weights[name] for name in FEATURES
    ]
    assert list(pdf.prediction) == pytest.approx(recomputed)


def test_onehot_model_matches_elastic_net_and_handles_unseen_categories(
    spark, planted_dir, out
):
    result = demand_models.demand_linear_onehot(spark, planted_dir, out)
    train = result.where("NOT is_eval").toPandas()
    encoded = pd.get_dummies(
        train[list(FEATURES)], columns=list(FEATURES[:3])
    ).to_numpy(float)
    expected = brute_force.elastic_net_predictions(encoded, train.trip_count.to_numpy())
    assert list(train.prediction) == pytest.approx(expected, abs=0.01)

    model = PipelineModel.load(f"{out}/models/{demand_models.CATEGORICAL}")
    unseen = result.selectExpr(
        "* EXCEPT (prediction, pickup_hour)", "pickup_hour + 1 pickup_hour"
    )
    assert np.isfinite(predict(model, unseen).toPandas().prediction).all()


def test_boosted_trees_outperform_linear_models_on_nonlinear_demand(
    spark, planted_dir, boosted
):
    scores = sorted(boosted.comparison.collect())
    out = boosted.out
    assert scores[0].r2_score < scores[1].r2_score < 0.5 < 0.95 < scores[2].r2_score

    demand = spark.createDataFrame(
        run_sql(planted_dir, build_standalone_sql("zone_demand"))
    )
    held_out = split_demand(demand.repartition(3)).where("is_eval")
    for score in scores:
        pdf = predict(
            PipelineModel.load(f"{out}/models/{score.model}"), held_out
        ).toPandas()
        r2 = 1 - mean_squared_error(pdf) / pdf.trip_count.var(ddof=0)
        mae = (pdf.prediction - pdf.trip_count).abs().mean()
        assert score[1:] == pytest.approx(
            (600, len(pdf), r2, mae, mean_squared_error(pdf))
        )

    importances = read_json(out, "feature_importance.json")
    assert {entry["display_name"] for entry in importances[:3]} == {
        "Latitude",
        "Longitude",
        "Hour",
    }
    assert sum(entry["importance_gain"] for entry in importances) == pytest.approx(1)
    ranks = [entry["weight_rank"] for entry in read_json(out, "linear_weights.json")]
    assert ranks == [1, 2, 3, 4, 5, 6]


def test_boosted_model_is_consistent_across_jobs(boosted):
    held_out = boosted.predictions.where("is_eval").toPandas()
    score = max(boosted.comparison.collect())
    assert mean_squared_error(held_out) == pytest.approx(score.mean_squared_error)
    published = read_json(boosted.out, "feature_importance.json")
    assert is_close(boosted.importances.toArrow().to_pylist(), published)


def test_forecast_is_accurate_on_held_out_months(boosted):
    pdf = boosted.forecast.toPandas()
    assert (set(pdf.pickup_month), len(pdf)) == ({11}, 200)
    assert mean_squared_error(pdf) < 0.05 * pdf.trip_count.var()


def test_forecast_has_no_leakage_from_held_out_months(boosted):
    baseline = boosted.forecast
    with_spike = boosted.busier_forecast
    assert_same_rows(baseline.drop("trip_count"), with_spike.drop("trip_count"))
    assert with_spike.where("trip_count > 900").count() == 1


def test_boosting_is_deterministic_across_core_and_partition_counts():
    def train_and_predict(cores: int, partitions: int) -> list[float]:
        command = [sys.executable, "-c", BOOSTING_SCRIPT, str(cores), str(partitions)]
        stdout = subprocess.check_output(
            command, cwd=Path(__file__).parents[1], timeout=600
        )
        return json.loads(stdout.splitlines()[-1])

    assert train_and_predict(1, 2) == pytest.approx(train_and_predict(6, 11), rel=1e-9)


@pytest.mark.parametrize(
    "job", [demand_models.demand_linear_onehot, demand_models.demand_boosted]
)
def test_model_trains_and_predicts_on_single_trip(spark, tmp_path, job):
    (row,) = job(
        spark, town.write_tables(tmp_path, {"raw_trips": [town.make_trip()]})
    ).collect()
    assert not row.is_eval
    assert row.prediction == pytest.approx(1, abs=0.01)


@pytest.mark.parametrize(
    "job",
    [
        demand_models.demand_linear,
        demand_models.demand_boosted,
        demand_models.demand_forecast_ahead,
        demand_models.linear_weights,
        demand_models.feature_importance,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
