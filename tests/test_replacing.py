"""Tests that tables, folders and models stay consistent during overwrites and failed writes."""

import shutil
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests import town
from tests.brute_force import get_modification_times, read_json
from tests.comparing import assert_same_rows, run_sql
from zonelab.operators.regression import FEATURES, fit_linear, load_split, save_model
from zonelab.plain_sql import build_standalone_sql
from zonelab.plans.rebuilding import REPORT_FILE, republish_tables
from zonelab.sources.documents import write_documents
from zonelab.sources.files import Folder
from zonelab.sources.tables import (
    attach_table,
    read_table,
    restore_table,
    save_folder,
    save_table,
    table_history,
)
from zonelab.sources.versions import VersionedOutput


@pytest.fixture
def name() -> str:
    """Return a table name that does not yet exist in the shared catalog."""
    return f"numbers_{uuid.uuid4().hex}"


@pytest.fixture
def failing_midway(spark) -> DataFrame:
    """Return a DataFrame that raises on its last row, after many partitions have been written."""
    return spark.range(0, 2000, 1, 20).selectExpr(
        "if(id < 1999, id, raise_error('torn')) AS id"
    )


def ids(df: DataFrame) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_write_preserves_table_and_leaves_no_orphan_files(
    spark, failing_midway, name, out
):
    save_table(spark.range(3), out, name)
    with pytest.raises(Exception, match="torn"):
        save_table(failing_midway, out, name)
    assert (
        ids(spark.table(name)) == ids(read_table(spark, f"{out}/{name}")) == [0, 1, 2]
    )

    mtimes_before = get_modification_times(out)
    with pytest.raises(OSError, match="5 rows, not 4"):
        save_table(spark.range(4), out, name, expected_rows=5)
    assert get_modification_times(out).keys() <= mtimes_before.keys()
    save_table(spark.range(7, 9), out, name)
    assert ids(spark.table(name)) == [7, 8]


def test_failed_first_write_publishes_nothing(spark, failing_midway, name, out):
    with pytest.raises(Exception, match="torn"):
        save_table(failing_midway, out, name)
    assert not spark.catalog.tableExists(name)
    assert attach_table(spark, out, name) is None


def test_readers_see_consistent_snapshots_during_writes(spark, name, out):
    def publish(*versions: int) -> None:
        for version in versions:
            save_table(
                spark.range(0, 500, 1, 5).selectExpr(f"{version} AS version"), out, name
            )

    publish(0)
    snapshots = []
    with ThreadPoolExecutor() as pool:
        writer = pool.submit(publish, 1, 2, 3, 4)
        while not writer.done():
            snapshots.append([row.version for row in spark.table(name).collect()])
        writer.result()
    assert snapshots and all(rows == rows[:1] * 500 and rows for rows in snapshots)


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, name, out):
    first_version = save_table(spark.range(3), out, name)
    save_table(spark.table(name).selectExpr("2 * id AS id"), out, name)
    save_table(
        spark.table(name).selectExpr("string(id) AS id", "array(id) AS more"), out, name
    )
    assert sorted(spark.table(name).collect()) == [("0", [0]), ("2", [2]), ("4", [4])]
    assert ids(first_version) == [0, 1, 2]
    save_table(spark.table(name).limit(0), out, name)
    assert read_table(spark, f"{out}/{name}").columns == ["id", "more"]
    assert spark.table(name).collect() == []


def test_table_stays_queryable_while_columns_are_added(spark, name, out, monkeypatch):
    save_table(spark.range(2), out, name)
    original_sql, snapshots = spark.sql, []

    def run_and_snapshot(statement: str) -> DataFrame:
        result = original_sql(statement)
        snapshots.append(sorted(spark.table(name).collect()))
        return result

    monkeypatch.setattr(spark, "sql", run_and_snapshot)
    save_table(
        spark.range(7, 8).selectExpr("id", "array(id) AS `airport fee`"), out, name
    )
    assert snapshots == [[(0,), (1,)], [(0, None), (1, None)], [(7, [7])]]


def test_earlier_version_can_be_restored_until_its_files_are_deleted(
    spark, name, tmp_path
):
    out = str(tmp_path / "it's 100% ours")
    for row_count in (1, 2, 3):
        save_table(spark.range(row_count), out, name)
    assert ids(restore_table(spark, out, name, 2)) == ids(spark.table(name)) == [0, 1]
    history = sorted(table_history(spark, out, name).collect())
    assert [(row.rows, row.in_use) for row in history] == [
        (1, 0),
        (2, 1),
        (3, 0),
        (2, 1),
    ]

    shutil.rmtree(history[0].path)
    with pytest.raises(FileNotFoundError, match="Version 1"):
        restore_table(spark, out, name, 1)
    with pytest.raises(ValueError, match="no version 9"):
        restore_table(spark, out, name, 9)


def test_attach_table_recovers_write_interrupted_after_commit(
    spark, name, out, monkeypatch
):
    save_table(spark.range(1), out, name)
    monkeypatch.setattr("zonelab.sources.tables.attach_table", lambda *_: None)
    save_table(spark.range(2), out, name)
    assert ids(spark.table(name)) == [0]
    assert ids(attach_table(spark, out, name)) == [0, 1]


def test_conflicting_commit_is_retried_as_next_version(spark, out, monkeypatch):
    original_create_text = Folder.create_text

    def create_text_with_conflict(folder, *args):
        monkeypatch.undo()
        VersionedOutput(spark, out).publish(lambda _: {"by": "quick"})
        original_create_text(folder, *args)

    monkeypatch.setattr(Folder, "create_text", create_text_with_conflict)
    assert VersionedOutput(spark, out).publish(lambda _: {"by": "slow"}).number == 2
    assert [
        version.note["by"] for version in VersionedOutput(spark, out).history()
    ] == ["quick", "slow"]


def test_managed_table_with_same_name_is_not_overwritten(spark, name, out):
    spark.range(2).write.saveAsTable(name)
    with pytest.raises(ValueError, match="managed table"):
        save_table(spark.range(5), out, name)
    assert ids(spark.table(name)) == [0, 1]


def test_failed_write_or_rename_preserves_existing_folder(
    spark, failing_midway, out, monkeypatch
):
    save_folder(spark.range(3), f"{out}/plain")
    with pytest.raises(Exception, match="torn"):
        save_folder(failing_midway, f"{out}/plain")
    original_move = Folder.move

    def fail_staging_move(folder, source, target, replace):
        if source.startswith("draft"):
            raise OSError("storage is busy")
        original_move(folder, source, target, replace=replace)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="busy"):
        patch.setattr(Folder, "move", fail_staging_move)
        save_folder(spark.range(9), f"{out}/plain")
    assert ids(spark.read.parquet(f"{out}/plain")) == [0, 1, 2]
    assert (
        ids(save_folder(spark.read.parquet(f"{out}/plain").limit(0), f"{out}/plain"))
        == []
    )


def test_failed_write_preserves_existing_documents(spark, failing_midway, out):
    write_documents(spark.range(1), f"{out}/layers", "id || '.json'", replace_all=True)
    with pytest.raises(Exception, match="torn"):
        write_documents(
            failing_midway.where("id > 1995"), f"{out}/layers", "id", replace_all=True
        )
    assert read_json(out, "layers", "0.json") == {"id": 0}


def test_failed_write_preserves_existing_model(spark, failing_midway, out):
    split = spark.range(9).selectExpr(
        *(f"id AS {name}" for name in (*FEATURES, "trip_count"))
    )
    model = save_model(fit_linear(split), split, out, "linear")
    mtimes_before = get_modification_times(out, "models", "linear")
    with pytest.raises(Exception, match="torn"):
        save_model(model, failing_midway, out, "linear")
    assert get_modification_times(out, "models", "linear") == mtimes_before
    assert_same_rows(load_split(spark, out, "linear"), split)


def test_corrupt_feed_fails_only_dependent_table_and_needs_no_cleanup(
    spark, tmp_path, out
):
    data_dir = town.write_tables(tmp_path / "data", town.tables(), parts=[0])
    initial_report = {
        row.tbl: row for row in republish_tables(spark, data_dir, out).collect()
    }

    # Deliberately corrupt one file in the next delivery.
    town.write_tables(tmp_path / "data", town.tables(), parts=[1])
    Path(data_dir, "green_2015.parquet", "part-1.parquet").write_text(
        "not parquet at all"
    )
    with pytest.raises(RuntimeError, match="era_zone_period: .*part-1"):
        republish_tables(spark, data_dir, out)
    report = {entry["tbl"]: entry for entry in read_json(out, REPORT_FILE)}
    assert [name for name in report if report[name]["status"] == "failed"] == [
        "era_zone_period"
    ]
    assert report["era_zone_period"]["trips"] == initial_report["era_zone_period"].trips
    assert report["cleaned_trips"]["trips"] > initial_report["cleaned_trips"].trips

    town.write_tables(tmp_path / "data", town.tables(), parts=[1])
    expected = run_sql(data_dir, build_standalone_sql("republish_tables"))
    assert_same_rows(republish_tables(spark, data_dir, out), expected)
    for table in ("zone_demand", "od_matrix", "era_zone_period"):
        assert_same_rows(
            spark.table(table), run_sql(data_dir, build_standalone_sql(table))
        )
