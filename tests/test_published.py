"""Tests for jobs that run from published tables and saved models without the source feeds."""

import shutil

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_same_rows, run_sql
from zonelab.__main__ import main
from zonelab.jobs import JOBS
from zonelab.operators.regression import FEATURES
from zonelab.plain_sql import build_standalone_sql
from zonelab.plans.demand_models import LINEAR
from zonelab.sources.inputs import DataDirWithOutputs


@pytest.fixture(scope="module")
def published(spark, town_dir, tmp_path_factory) -> DataDirWithOutputs:
    out = str(tmp_path_factory.mktemp("out"))
    no_feeds_dir = tmp_path_factory.mktemp("no_feeds")
    centers_dir = "dispatch_centers.parquet"
    shutil.copytree(f"{town_dir}/{centers_dir}", no_feeds_dir / centers_dir)
    for job in ("trips_with_period", "era_zone_period"):
        JOBS[job](spark, town_dir, out)
    data_dir = DataDirWithOutputs(str(no_feeds_dir), out)
    for job in ("zone_demand", "od_matrix", "demand_linear"):
        JOBS[job](spark, data_dir, out)
    return data_dir


@pytest.mark.parametrize(
    "job", ["demand_overview", "pagerank_hubs", "demand_baseline_scores", "era_summary"]
)
def test_published_tables_and_source_feeds_produce_same_results(
    spark, town_dir, published, job
):
    assert_same_rows(
        JOBS[job](spark, published), run_sql(town_dir, build_standalone_sql(job))
    )


def test_saved_model_reports_weights_and_scores_new_rows(
    spark, frame, town_dir, published, out
):
    saved, retrained = (
        JOBS["linear_weights"](spark, d).collect() for d in (published, town_dir)
    )
    assert [row.weight for row in saved] == pytest.approx(
        [row.weight for row in retrained]
    )

    features = dict(zip(FEATURES, (5, 2, 8, 40, -74)))
    frame(
        ", ".join(f"{name} double" for name in features), [features.values()]
    ).write.parquet(out)
    (row,) = JOBS["predict_demand"](spark, out, published.output_dir, LINEAR).collect()
    expected = sum(weight * features.get(name, 1) for name, weight, _ in saved)
    assert row.prediction == pytest.approx(expected)


def test_cli_accepts_published_folder(spark, published, capsys):
    main(["dataset_totals", str(published), "--published", published.output_dir])
    assert "AM_PEAK" in capsys.readouterr().out


def test_reading_unpublished_table_raises(spark, town_dir, out):
    with pytest.raises(AnalysisException, match="era_zone_period"):
        JOBS["zone_totals"](spark, DataDirWithOutputs(town_dir, out))
