"""Tests for grouped quantiles and the six regression metrics, checked against NumPy."""

import numpy as np
import pytest

from tests import brute_force, town
from tests.brute_force import get_modification_times, read_json
from tests.comparing import assert_same_rows
from zonelab.operators.quantiles import grouped_quantiles
from zonelab.operators.regression import ERROR_FIGURES, error_figures
from zonelab.plans import demand_models
from zonelab.plans.demand_models import EVALUATION_FILE, LINEAR, demand_model_evaluation
from zonelab.plans.grid import zone_demand
from zonelab.sources.inputs import DataDirWithOutputs

QUANTILES = {"least": 0, "third": 1 / 3, "median": 0.5, "most": 1}


@pytest.mark.usefixtures("either_join")
def test_grouped_quantiles_match_numpy(frame):
    rng = np.random.default_rng(1)
    groups = {f"small {n}": rng.normal(size=n) for n in range(1, 40)} | {
        "hot": np.append(rng.exponential(size=6000).round(2), 1e9),
        "equal": np.full(10, 0.1),
        "neighbours": np.array([1.0, np.nextafter(1.0, 2), -0.0, 0.0, 5e-324]),
        None: np.array([2.0, 1.0]),
    }
    rows = [(g, value) for g in groups for value in groups[g]] + [
        ("hot", None),
        ("blank", None),
    ]
    result = grouped_quantiles(
        frame("low string, n double", rows), ["low"], "n", QUANTILES, slices=64
    )
    assert result.columns == ["low", *QUANTILES]
    assert {row[0]: row[1:] for row in result.collect()} == {
        group: pytest.approx(
            np.quantile(values, [*QUANTILES.values()]), rel=1e-13, abs=1e-15
        )
        for group, values in groups.items()
    }


def test_ungrouped_quantiles_handle_empty_input_and_reject_non_finite_values(frame):
    def compute_median(*values: float) -> list:
        df = frame("v double", [(value,) for value in values])
        return grouped_quantiles(df, [], "v", {"median": 0.5}).collect()

    assert (compute_median(), compute_median(4, 1, 2, 2.5)) == ([], [(2.25,)])
    for non_finite in (np.inf, np.nan):
        with pytest.raises(ValueError, match="finite"):
            compute_median(1, non_finite)


def test_prediction_bias_lowers_r2_but_not_explained_variance(frame):
    labels = np.array([1, 2, 3, 10])
    predictions = np.array([-2.0, -1.0, 0.0, 7.5])
    rows = [("biased", *pair) for pair in zip(labels, predictions)] + [
        ("flat", 4, 5.0)
    ] * 3
    scored = frame("model string, trip_count bigint, prediction double", rows)
    biased, flat = sorted(error_figures(scored, ["model"]).collect())
    assert biased[1:] == pytest.approx(
        brute_force.regression_metrics(labels, predictions)
    )
    assert biased.r2_score < 0.5 < 0.99 < biased.explained_variance
    assert flat[1:] == (1, 1, pytest.approx(np.log(6 / 5) ** 2), 1, None, None)


def test_saved_model_is_evaluated_on_its_original_holdout_set(
    spark, town_dir, sparse_dir, tmp_path, out, monkeypatch
):
    expected = demand_model_evaluation(spark, town_dir, out, LINEAR).toArrow()
    mtimes_before = get_modification_times(out, "models")
    zone_demand(spark, sparse_dir, out)
    monkeypatch.setitem(demand_models.TRAINERS, LINEAR, None)
    result = demand_model_evaluation(
        spark, DataDirWithOutputs(f"{tmp_path}/no feed", out), model=LINEAR
    )
    assert_same_rows(result, expected)
    assert get_modification_times(out, "models") == mtimes_before


@pytest.mark.parametrize("trips", [0, 1])
def test_metrics_are_null_without_holdout_set(spark, tmp_path, out, trips):
    data_dir = town.write_tables(
        tmp_path / "data", {"raw_trips": [town.make_trip()] * trips}
    )
    rows = (
        demand_model_evaluation(spark, data_dir, out, LINEAR)
        .select(*ERROR_FIGURES)
        .collect()
    )
    assert rows == [(None,) * 6] * trips
    assert read_json(out, EVALUATION_FILE) == [
        {"model": LINEAR, **dict.fromkeys(ERROR_FIGURES)}
    ]
