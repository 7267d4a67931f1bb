"""Scalability tests: predicate pushdown, scan and shuffle counts, and executor loss recovery."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from tests import town
from tests.comparing import assert_same_rows, run_sql
from zonelab.jobs import JOBS
from zonelab.operators import pagerank
from zonelab.operators.clustering.cells import CellPoints
from zonelab.operators.joins import join_lookup
from zonelab.plain_sql import build_standalone_sql
from zonelab.settings import BROADCAST_BYTES


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_cleaning_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, town_dir
):
    plan = get_physical_plan(JOBS["demand_overview"](spark, town_dir))
    assert "GreaterThanOrEqual(pickup_latitude,40.5)" in plan
    assert "LessThanOrEqual(trip_distance,50.0)" in plan
    assert not re.search("passenger_count|dropoff_datetime|file_month", plan)


def test_nearest_center_uses_one_arrow_udf_and_no_join_or_shuffle(spark, sample_dir):
    operators = get_plan_operators(JOBS["nearest_center"](spark, sample_dir))
    assert set(operators) == {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "ArrowEvalPython",
    }
    assert operators.count("ArrowEvalPython") == 1


def test_preview_applies_row_limit_without_coalescing_the_scan(spark, tmp_path):
    data_dir = town.write_tables(tmp_path, {"raw_trips": [town.make_trip()] * 200_100})
    preview = JOBS["preview_trips"](spark, data_dir)
    assert "Coalesce" not in get_plan_operators(preview)
    assert preview.count() == 200_000


def test_spatial_join_shuffles_edges_but_not_points(spark, town_dir):
    result = JOBS["points_to_zones"](spark, town_dir)
    operators = get_plan_operators(result)
    assert (operators.count("BroadcastHashJoin"), operators.count("Exchange")) == (1, 1)
    assert "Python" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "job",
    [
        "daily_dispatch_gain",
        "zone_snap_error",
        "zone_flows",
        "demand_volatility",
        "zone_share_shift",
        "weighted_dispatch_gain",
    ],
)
def test_trips_are_scanned_once_without_cross_joins(spark, town_dir, job):
    plan = get_physical_plan(JOBS[job](spark, town_dir))
    assert plan.count("raw_trips.parquet") == 1
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|SinglePartition", plan
    )


def test_saved_documents_are_parsed_once(spark, town_dir):
    assert (
        get_physical_plan(JOBS["zone_drift_report"](spark, town_dir)).count("from_json")
        == 1
    )


def test_skewed_join_key_is_spread_across_tasks_when_lookup_is_large(
    spark, frame, configure
):
    configure(BROADCAST_BYTES.setting, 0)
    configure("spark.sql.shuffle.partitions", 48)
    configure("spark.sql.adaptive.enabled", False)
    facts = spark.range(0, 3200, 1, 16).selectExpr(
        "if(id < 3199, 'hot', 'unknown') AS key"
    )
    joined = join_lookup(
        facts, frame("key string, v int", [("hot", 1)]), ["key"], "left"
    )
    assert joined.selectExpr("count(*)", "count(v)").first() == (3200, 3199)
    task_counts = (
        joined.selectExpr("spark_partition_id() AS task", "v").groupBy("task").sum("v")
    )
    assert max(row_count or 0 for _, row_count in task_counts.collect()) <= 3200 / 5


@pytest.mark.parametrize(
    ("job", "owner", "step"),
    [
        ("cell_pagerank", pagerank, "_take_steps"),
        ("refine_trip_layouts", CellPoints, "tally"),
    ],
)
def test_iterative_jobs_recover_from_executor_loss(
    spark, town_dir, monkeypatch, job, owner, step
):
    jsc = spark.sparkContext._jsc
    original_step = getattr(owner, step)
    evicted_rdd_ids = []

    def step_with_executor_loss(*args):
        """Simulate losing all executors by dropping every cached block and shuffle output."""
        spark_env = jsc.env()
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_step(*args)

    monkeypatch.setattr(owner, step, step_with_executor_loss)
    assert_same_rows(
        JOBS[job](spark, town_dir), run_sql(town_dir, build_standalone_sql(job))
    )
    assert evicted_rdd_ids
