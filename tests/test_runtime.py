"""Tests for shared storage configuration and the command-line interface."""

from types import SimpleNamespace

import pytest

from zonelab.__main__ import build_parser, main
from zonelab.jobs import JOBS
from zonelab.runtime import resolve_output_folder, get_shared_folder


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a fake SparkSession that records the paths passed to ``setCheckpointDir``."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, folders=checkpoint_dirs)


def test_checkpoints_and_default_outputs_use_configured_folder():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert resolve_output_folder(session).startswith("hdfs:///shared/zonelab-")
    assert session.folders == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, {}))


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_job_runs_from_cli(spark, town_dir, out, capsys):
    main(["pending_layouts", town_dir, "--k", "15", "--save", out])
    assert spark.read.parquet(out).where("status = 'reuse'").count() == 1
    main(["dataset_totals", town_dir])
    assert "AM_PEAK" in capsys.readouterr().out
