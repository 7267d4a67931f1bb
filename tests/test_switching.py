"""Tests that directories and partitions stay consistent if a run fails or is killed at any rename."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrame

from tests.brute_force import get_modification_times
from zonelab.operators.regression import (
    FEATURES,
    fit_linear,
    load_model,
    load_split,
    save_model,
)
from zonelab.sources.files import Folder
from zonelab.sources.tables import read_table, replace_partitions, save_folder

SCHEMA = "v int, p string"

# Partition a is new, b is overwritten, c is emptied and d is unchanged.
OLD = [(1, "b"), (2, "c"), (3, "d")]
WRITTEN = [(4, "a"), (5, "b")]
NEW_ROWS = [(3, "d"), *WRITTEN]


@contextmanager
def stopped_at(rename: int, *, killed: bool) -> Iterator[None]:
    """Fail the rename at zero-based index ``rename``. If ``killed``, fail all later ones too."""
    original_move, call_counter = Folder.move, count()

    def failing_move(folder: Folder, source: str, target: str, replace: bool) -> None:
        if (call_index := next(call_counter)) == rename or (
            killed and call_index > rename
        ):
            raise OSError("stopped by the test")
        original_move(folder, source, target, replace=replace)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", failing_move)
        yield


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(df.collect())


@pytest.fixture
def torn(spark) -> DataFrame:
    """Return a DataFrame that raises an error when evaluated."""
    return spark.range(1).selectExpr("int(raise_error('torn ' || id)) AS v", "'b' AS p")


@pytest.mark.parametrize("killed", [False, True], ids=["failed", "killed"])
@pytest.mark.parametrize("rename", range(7))
def test_partitions_are_replaced_atomically(spark, frame, torn, out, rename, killed):
    replace_partitions(frame(SCHEMA, OLD), out, "p", "bcd")
    with stopped_at(rename, killed=killed):
        replace_partitions(frame(SCHEMA, WRITTEN), out, "p", "abc")
    if killed:
        with pytest.raises(Exception, match="torn"):
            replace_partitions(torn, out, "p", "b")
    assert collect_sorted(spark.read.parquet(out)) == (NEW_ROWS if rename == 6 else OLD)


def test_interrupted_rollback_resumes_and_deletes_no_files(spark, frame, tmp_path, out):
    replace_partitions(frame(SCHEMA, OLD), out, "p", "bcd")
    original_files = {file.name for file in get_modification_times(out)}
    for rename in (5, 1, 1, 1, 1):
        with stopped_at(rename, killed=True):
            replace_partitions(frame(SCHEMA, WRITTEN), out, "p", "abc")
    assert collect_sorted(spark.read.parquet(out)) == OLD

    replace_partitions(frame(SCHEMA, WRITTEN), out, "p", "abc")
    assert collect_sorted(spark.read.parquet(out)) == NEW_ROWS
    assert original_files <= {file.name for file in get_modification_times(tmp_path)}


@pytest.mark.parametrize("rename", range(4))
def test_folder_can_be_read_and_rewritten_in_place_after_crash(
    spark, frame, out, rename
):
    save_folder(frame(SCHEMA, OLD), out, "p")
    with stopped_at(rename, killed=True):
        save_folder(frame(SCHEMA, NEW_ROWS), out, "p")
    expected = NEW_ROWS if rename == 3 else OLD
    assert collect_sorted(read_table(spark, out)) == expected
    assert collect_sorted(
        save_folder(read_table(spark, out).where("v = 3"), out, "p")
    ) == [(3, "d")]


def test_model_can_be_loaded_after_crash_between_renames(spark, out):
    split = spark.range(9).selectExpr(
        *(f"id AS {name}" for name in (*FEATURES, "trip_count"))
    )
    model = save_model(fit_linear(split), split, out, "linear")
    with stopped_at(2, killed=True):
        save_model(model, split.limit(1), out, "linear")
    assert load_model(out, "linear").uid == model.uid
    assert load_split(spark, out, "linear").count() == 9
