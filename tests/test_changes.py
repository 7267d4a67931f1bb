"""Test diffs between table versions against independently computed counts."""

import math
import random
from collections import Counter

import pytest

from tests import town
from zonelab.operators.changes import trip_changes
from zonelab.plans.rebuilding import COUNT_COLUMNS, republish_tables, table_changes
from zonelab.sources.tables import read_table, restore_table, save_table

DEMAND_SCHEMA = "cell string, trip_count bigint"


def test_trip_level_changes_match_row_count_differences(frame):
    rng = random.Random(5)
    before, after = (
        [(rng.choice([None, *range(25)]), rng.choice([None, "a"])) for _ in range(70)]
        for _ in range(2)
    )
    old, new = Counter(before), Counter(after)
    change_types = {
        (False, True): "added",
        (True, False): "removed",
        (True, True): "restated",
    }
    expected = [
        (*key, old.get(key), new.get(key), change_types[key in old, key in new])
        for key in old | new
        if old[key] != new[key]
    ]
    actual = trip_changes(
        *(frame("zone int, flag string", rows) for rows in (before, after)), None
    )
    assert Counter(map(tuple, actual.collect())) == Counter(expected)
    assert {row[-1] for row in expected} == set(change_types.values())


def test_changes_sum_duplicate_keys_and_ignore_added_columns(frame):
    before = frame(
        "lat double, trips int", [(math.nan, 1), (math.nan, 2), (1.0, 4), (2.0, None)]
    )
    after = frame(
        "lat double, trips long, note string", [(math.nan, 3, "a"), (1.0, 5, "b")]
    )
    actual = sorted(trip_changes(before, after, "trips").collect())
    assert actual == [(1.0, 4, 5, "restated"), (2.0, 0, None, "removed")]
    assert trip_changes(before.limit(0), after.limit(0), "trips").collect() == []


def test_compares_current_version_with_any_earlier_version(spark, frame, out):
    def collect_changes(**options) -> list[tuple]:
        return sorted(table_changes(spark, out, **options).collect())

    with pytest.raises(FileNotFoundError, match="never been published"):
        collect_changes()
    save_table(frame(DEMAND_SCHEMA, [("a", 1), ("b", 2)]), out, "zone_demand")
    assert collect_changes() == [("a", None, 1, "added"), ("b", None, 2, "added")]
    save_table(frame(DEMAND_SCHEMA, [("a", 1), ("b", 3)]), out, "zone_demand")
    assert collect_changes() == [("b", 2, 3, "restated")]
    restore_table(spark, out, "zone_demand", 1)
    assert (collect_changes(), collect_changes(since=1)) == (
        [("b", 3, 2, "restated")],
        [],
    )
    assert sorted(read_table(spark, f"{out}/zone_demand", 2).collect()) == [
        ("a", 1),
        ("b", 3),
    ]
    with pytest.raises(ValueError, match="no version 7"):
        collect_changes(since=7)
    with pytest.raises(ValueError, match="there is no 'fares'"):
        collect_changes(table="fares")


def test_rebuild_changes_reconcile_with_trip_totals(spark, tmp_path, out):
    totals = []
    for part in (0, 1):
        data_dir = town.write_tables(tmp_path / "data", town.tables(), parts=[part])
        totals.append(
            dict(
                republish_tables(spark, data_dir, out).select("tbl", "trips").collect()
            )
        )
    for table in COUNT_COLUMNS:
        rows = table_changes(spark, out, table).collect()
        net_change = sum(
            (row.trips_after or 0) - (row.trips_before or 0) for row in rows
        )
        assert net_change == totals[1][table] - totals[0][table]
    assert totals[0] != totals[1]
