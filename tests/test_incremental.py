"""Tests for merges and streams: late data, duplicate deliveries and recovery from commit failures."""

import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests import town
from tests.brute_force import get_modification_times, read_json
from tests.comparing import assert_same_rows, run_sql
from zonelab.jobs import JOBS
from zonelab.plain_sql import build_standalone_sql
from zonelab.plans import upserts
from zonelab.sources.files import Folder
from zonelab.sources.merge_table import MergeTable, upsert_by_key

STATIC_TABLES = ("taxi_zones", "dispatch_centers")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a single failure just before or just after the n-th upcoming table commit."""
    original_create_text = Folder.create_text

    def inject_failure(commit_number: int, *, after: bool) -> None:
        countdown = iter(range(commit_number - 1, -1, -1))

        def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
            should_fail = name.startswith("commits/") and next(countdown, None) == 0
            if after or not should_fail:
                original_create_text(folder, name, text)
            if should_fail:
                raise OSError("stopped by the test")

        monkeypatch.setattr(Folder, "create_text", create_text_or_fail)

    return inject_failure


def assert_matches_reference_sql(
    spark, job: str, data_dir: str, output_dir: str, **options
) -> None:
    assert_same_rows(
        JOBS[job](spark, data_dir, output_dir, **options),
        run_sql(data_dir, build_standalone_sql(job)),
    )


def test_merge_rewrites_only_affected_partitions_and_matches_null_keys(
    spark, frame, out
):
    schema = "p int, key string, v int"
    upsert = upsert_by_key("p", "key")
    table = MergeTable(spark, out, schema, "p")
    table.merge(
        "first", frame(schema, [(1, "a", 1), (2, None, 1), (2, "b", 1)]), upsert
    )
    initial_files = set(table.read().inputFiles())
    assert table.merge("second", frame(schema, [(2, None, 2), (3, "c", 2)]), upsert)
    assert not table.merge("first", frame(schema, [(1, "a", 9)]), upsert)

    reopened = MergeTable(spark, out, schema, "p")
    assert reopened.deliveries == ["first", "second"]
    assert set(reopened.read().collect()) == {
        (1, "a", 1),
        (2, None, 2),
        (2, "b", 1),
        (3, "c", 2),
    }
    assert len(initial_files.intersection(reopened.read().inputFiles())) == 1


def test_repeated_merges_retain_two_snapshots_and_bounded_delivery_log(
    spark, frame, tmp_path
):
    for batch_id in range(10):
        table = MergeTable(spark, str(tmp_path), "v int")
        previous_df = table.read()
        assert table.merge(
            "batch", frame("v int", [(batch_id,)]), DataFrame.union, batch_id
        )
    assert (previous_df.count(), table.read().count(), table.deliveries) == (
        9,
        10,
        ["batch"],
    )
    assert len({file.parent for file in tmp_path.rglob("*.parquet")}) == 2

    assert not table.merge("batch", previous_df, DataFrame.union, 9)
    with pytest.raises(ValueError, match="past 3"):
        table.merge("batch", previous_df, DataFrame.union, 3)


def test_concurrent_writer_cannot_overwrite_commit(spark, frame, out):
    first_writer, second_writer = (MergeTable(spark, out, "v int") for _ in range(2))
    first_writer.merge("one", frame("v int", [(1,)]), DataFrame.union)
    with pytest.raises(FileExistsError):
        second_writer.merge("other", frame("v int", [(2,)]), DataFrame.union)
    assert MergeTable(spark, out, "v int").read().collect() == [(1,)]


@pytest.mark.parametrize("after", [False, True], ids=["before commit", "after commit"])
def test_demand_upsert_resumes_after_failure(
    spark, town_dir, out, stop_at_commit, after
):
    stop_at_commit(2, after=after)
    with pytest.raises(OSError, match="stopped"):
        upserts.zone_demand_upsert(spark, town_dir, out)
    assert_matches_reference_sql(spark, "zone_demand_upsert", town_dir, out)
    assert upserts.open_demand_table(spark, out).deliveries == [*town.MONTHS, "2015-12"]

    mtimes_before = get_modification_times(out)
    upserts.zone_demand_upsert(spark, town_dir, out)
    assert get_modification_times(out) == mtimes_before


def test_backfill_reads_only_late_feed_and_is_idempotent(
    spark, town_dir, tmp_path, out, stop_at_commit
):
    stop_at_commit(2, after=False)
    with pytest.raises(OSError, match="stopped"):
        upserts.era_backfill_upsert(spark, town_dir, out)
    initial_files = upserts.open_era_table(spark, out).read().inputFiles()

    for table in ("fhvhv_2019_later", "taxi_zones"):
        town.write_file(
            tmp_path / "late" / f"{table}.parquet", table, town.tables()[table]
        )
    for _ in range(2):
        merged = upserts.era_backfill_upsert(spark, str(tmp_path / "late"), out)
        assert_same_rows(
            merged, run_sql(town_dir, build_standalone_sql("era_backfill_upsert"))
        )
    assert {file for file in initial_files if "fhvhv_2019" not in file} < set(
        merged.inputFiles()
    )


@pytest.mark.parametrize("job", ["stream_trip_ingest", "stream_heat_cells"])
def test_stream_ingests_new_files_regardless_of_modification_time(
    spark, tmp_path, out, job
):
    data_dir = town.write_tables(tmp_path / "in", town.tables(), parts=[1])
    assert_matches_reference_sql(spark, job, data_dir, out)

    town.write_tables(tmp_path / "in", town.tables(), parts=[0])
    os.utime(f"{data_dir}/raw_trips.parquet/part-0.parquet", (1, 1))
    for _ in range(2):
        assert_matches_reference_sql(spark, job, data_dir, out)


@pytest.mark.parametrize(
    ("job", "name"),
    [("stream_heat_cells", "live_cells"), ("stream_trip_ingest", "live_trips")],
)
def test_stream_restart_fails_if_checkpoint_or_table_is_missing(
    spark, town_dir, tmp_path, out, job, name
):
    JOBS[job](spark, town_dir, out)
    for subdir in (name, "checkpoints"):
        shutil.copytree(f"{out}/{subdir}", tmp_path / f"only_{subdir}" / subdir)
        with pytest.raises(ValueError, match="not of the same stream"):
            JOBS[job](spark, town_dir, str(tmp_path / f"only_{subdir}"))


def test_heat_layers_are_refreshed_after_every_batch(
    spark, tmp_path, out, stop_at_commit
):
    data_dir = town.write_tables(
        tmp_path / "in", {"raw_trips": [town.make_trip()] * 24}
    )
    stop_at_commit(2, after=False)
    with pytest.raises(StreamingQueryException, match="stopped"):
        JOBS["stream_heat_cells"](spark, data_dir, out, files_per_batch=1)
    assert read_json(out, "heat", "AM_PEAK.json")["max"] == 12
    JOBS["stream_heat_cells"](spark, data_dir, out, files_per_batch=1)
    assert read_json(out, "heat", "AM_PEAK.json")["max"] == 24


def test_layout_refit_resumes_after_failure_and_rejects_late_data(
    spark, tmp_path, out, stop_at_commit
):
    job, tables = "stream_layout_refit", town.tables()
    data_dir = town.write_tables(
        tmp_path / "in", {name: tables[name] for name in STATIC_TABLES}
    )

    def write_monthly_files(*months: str) -> None:
        for month in months:
            rows = [row for row in tables["raw_trips"] if row["file_month"] == month]
            file = tmp_path / "in" / "raw_trips.parquet" / f"{month}.parquet"
            town.write_file(file, "raw_trips", rows)

    write_monthly_files(town.MONTHS[0])
    assert_matches_reference_sql(spark, job, data_dir, out)

    write_monthly_files(*reversed(town.MONTHS[1:]))
    stop_at_commit(1, after=True)
    with pytest.raises(StreamingQueryException, match="stopped"):
        JOBS[job](spark, data_dir, out)
    assert_matches_reference_sql(spark, job, data_dir, out)

    mtimes_before = get_modification_times(out, "live_layouts")
    late_june_file = tmp_path / "in" / "raw_trips.parquet" / "late.parquet"
    town.write_file(late_june_file, "raw_trips", [town.make_trip()])
    with pytest.raises(StreamingQueryException, match="2015-06 came after 2015-11"):
        JOBS[job](spark, data_dir, out)
    assert get_modification_times(out, "live_layouts") == mtimes_before
    assert_matches_reference_sql(spark, job, data_dir, str(tmp_path / "rebuilt"))
