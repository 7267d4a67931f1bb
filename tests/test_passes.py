"""Tests that passes over distributed points aggregate correctly and are not recomputed."""

from types import SimpleNamespace

import numpy as np
import pytest

from zonelab.operators.clustering.membership import assign_clusters, summarize_clusters
from zonelab.operators.clustering.points import DistributedPoints
from zonelab.operators.nearest import CenterIndex
from zonelab.plans.trips import read_trips
from zonelab.sources.inputs import read_trip_layouts


@pytest.mark.parametrize("fan_in", [2, 32])
def test_tree_aggregation_covers_all_points_at_any_depth(spark, monkeypatch, fan_in):
    monkeypatch.setattr("zonelab.operators.clustering.points.FAN_IN", fan_in)
    df = spark.range(0, 1000, 1, 9).selectExpr(
        "id % 2 AS side", "double(id) lat", "-id / 2 lon"
    )
    models = [SimpleNamespace(group=(side,)) for side in (1, 7, 0)]
    with DistributedPoints.of(
        df, ["side"], (model.group for model in models)
    ).cached() as points:
        totals = points.total(lambda _, block: block.positions.sum(axis=1), models)
        minimums = points.least(
            lambda _, block: np.flip(block.positions[:, -1]), models
        )
    assert list(map(list, totals)) == [[250_000, -125_000], [], [249_500, -124_750]]
    assert list(map(list, minimums)) == [[-499.5, 999], [], [-499, 998]]


def test_cluster_statistics_evaluate_nearest_center_udf_once(spark, town_dir, capsys):
    index = CenterIndex(read_trip_layouts(spark, town_dir), ["time_period"])
    summarize_clusters(assign_clusters(read_trips(spark, town_dir), index)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
