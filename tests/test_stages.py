"""Tests that stages rerun when their inputs or outputs change and are otherwise skipped."""

from pathlib import Path

import pytest

from tests import town
from tests.brute_force import get_modification_times
from zonelab.__main__ import build_parser
from zonelab.plans.trip_study import trip_study_run
from zonelab.sources.stages import fingerprint_paths, run_if_outdated
from zonelab.sources.tables import restore_table, save_table


def test_stage_reruns_only_when_outdated_or_forced(spark, tmp_path):
    source = tmp_path / "in" / "a.txt"
    target = tmp_path / "copy.txt"
    source.parent.mkdir()

    def run(stage=lambda _: target.write_text(source.read_text()), **options) -> int:
        paths = [str(source.parent)], [str(target)]
        return run_if_outdated(
            spark, f"{tmp_path}/record", *paths, stage, **options
        ).number

    def fail_after_partial_write(_):
        target.write_text("half")
        raise OSError("stopped")

    source.write_text("one")
    assert [run(), run(), run(force=True)] == [1, 1, 2]
    source.write_text("two")
    assert [run(), run()] == [3, 3]
    (source.parent / "b.txt").write_text("more")
    assert run() == 4
    target.unlink()
    assert run() == 5
    with pytest.raises(OSError, match="stopped"):
        run(fail_after_partial_write, force=True)
    assert (run(), target.read_text()) == (6, "two")
    assert [
        run(lambda _: source.write_text("changed meanwhile"), force=True),
        run(),
    ] == [7, 8]


def test_table_fingerprint_reflects_current_version(spark, out):
    fingerprints = [fingerprint_paths(spark, [f"{out}/digested"])]
    for _ in range(2):
        save_table(spark.range(3), out, "digested")
        fingerprints.append(fingerprint_paths(spark, [f"{out}/digested"]))
    restore_table(spark, out, "digested", 1)
    assert len(set(fingerprints)) == 3
    assert fingerprint_paths(spark, [f"{out}/digested"]) == fingerprints[1]


def test_zones_are_refitted_only_when_new_trips_arrive(spark, tmp_path, out):
    def run_and_count_trips() -> int:
        trip_study_run(spark, str(tmp_path / "data"), out, "trips")
        rows = trip_study_run(spark, str(tmp_path / "data"), out, "zones").collect()
        return sum(center.trips for row in rows for center in row.centers)

    town.write_tables(tmp_path / "data", town.sparse_tables(), parts=[0])
    assert run_and_count_trips() == 51
    mtimes_before = get_modification_times(out)
    spark.sql("DROP TABLE cleaned_trips")
    assert (run_and_count_trips(), get_modification_times(out)) == (51, mtimes_before)
    assert spark.table("cleaned_trips").count() == 51
    town.write_tables(tmp_path / "data", town.sparse_tables(), parts=[1])
    assert run_and_count_trips() == 101
    assert (
        len(list(Path(out, "stage_records", "zones", "_commits").glob("*.json"))) == 2
    )


def test_cli_parses_force_flag():
    argv = ["trip_study_run", "data", "--force"]
    assert [build_parser().parse_args(argv[:n]).force for n in (2, 3)] == [False, True]
