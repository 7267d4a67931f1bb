"""Tests for file ingestion, catalog tables, JSON documents and CSV."""

import csv
import json
import random
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import town
from tests.brute_force import get_modification_times, read_json
from tests.comparing import assert_same_rows, run_sql
from zonelab.plain_sql import build_standalone_sql
from zonelab.plans import grid, loading, trips
from zonelab.sources import deliveries
from zonelab.sources.conversions import conform_to_schema
from zonelab.sources.csv_files import read_ordered_csv, write_ordered_csv
from zonelab.sources.deliveries import load_deliveries, read_rejected_values
from zonelab.sources.documents import parse_json_bodies, write_documents
from zonelab.sources.files import Folder
from zonelab.sources.schemas import RIDE_HAIL_SCHEMA
from zonelab.sources.tables import replace_partitions


@pytest.fixture
def inbox(spark, tmp_path) -> Path:
    """Return a directory of the test town's file feeds, one of which has schema drift."""
    tables = town.tables()
    inbox_dir = tmp_path / "inbox"
    for file, table in {
        "yellow_2024/all.parquet": "yellow_2024",
        "fhvhv_2019/spring [draft] 100%.parquet": "fhvhv_2019_early",
        "fhvhv_2019/month=later/rest.parquet": "fhvhv_2019_later",
        "fhvhv_2024/all.parquet": "fhvhv_2024",
    }.items():
        town.write_file(inbox_dir / file, table, tables[table])
    return inbox_dir


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount ``tmp_path`` at a ViewFs URI that only Hadoop can resolve, as on many clusters."""
    mount_table = f"mount{uuid.uuid4().hex}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


def corrupt_last_row_group(path: Path) -> None:
    """Overwrite part of the last row group, leaving the footer and the first rows readable."""
    footer = pq.read_metadata(path)
    chunk = footer.row_group(footer.num_row_groups - 1).column(4)
    with path.open("r+b") as stream:
        stream.seek(chunk.data_page_offset)
        stream.write(b"\xff" * 24)


def assert_complete_2019_feed(df) -> None:
    """Assert that all rows loaded, with the early files' fees cast to double and flags to string."""
    tables = town.tables()
    early_rows = [
        (*trip, fee, None if flag is None else str(flag), month)
        for *trip, fee, flag, month in tables["fhvhv_2019_early"]
    ]
    assert df.dtypes[6:8] == [("airport_fee", "double"), ("wav_match_flag", "string")]
    assert Counter(map(tuple, df.collect())) == Counter(
        early_rows + tables["fhvhv_2019_later"]
    )


def test_load_feeds_is_complete_and_idempotent(spark, inbox, out):
    counts = {"fhvhv_2019": 360, "fhvhv_2024": 180, "yellow_2024": 180}
    audit = [
        (t, f"{t[-4:]}-0{month}", n // 2, n)
        for t, n in counts.items()
        for month in (4, 5)
    ]
    for _ in range(2):
        assert sorted(loading.load_feeds(spark, str(inbox), out).collect()) == audit
    assert_complete_2019_feed(spark.table("fhvhv_2019"))


@pytest.mark.parametrize("storage", ["local", "mounted"])
def test_unreadable_files_are_reported_and_skipped(spark, inbox, mounted, storage):
    # Seven synthetic files, each deliberately invalid.
    feed = inbox / "fhvhv_2019"
    (feed / "a-empty.parquet").touch()
    (feed / "b-text.parquet").write_text("not parquet at all")
    table = "fhvhv_2019_later"
    town.write_file(
        feed / "c-torn.parquet", table, town.tables()[table], row_group_size=50
    )
    corrupt_last_row_group(feed / "c-torn.parquet")
    for name, columns in {
        "d-nested": {"pulocationid": [1], "trip_miles": [[1.0]]},
        "e-foreign": {"customer": ["someone"]},
        "f-placeless": {"trip_miles": [1.0]},
        "g-mistyped": {"pulocationid": [1], "pickup_datetime": [True]},
    }.items():
        pq.write_table(pa.table(columns), feed / f"{name}.parquet")

    root = mounted if storage == "mounted" else inbox.parent
    source = f"{root}/inbox/{feed.name}"
    out = f"{root}/out"
    loaded, status = load_deliveries(
        spark, source, RIDE_HAIL_SCHEMA, out, "drifting", ["pulocationid"]
    )
    assert_complete_2019_feed(loaded)
    file_statuses = [
        (row.status, row.rows, bool(row.error)) for row in sorted(status.collect())
    ]
    assert file_statuses == [("failed", None, True)] * 7 + [("loaded", 180, False)] * 2


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_timestamps_load_unchanged_across_parquet_encodings(
    spark, configure, tmp_path, out, zone
):
    configure("spark.sql.session.timeZone", zone)
    times = [datetime(2019, 7, 1, 13, 37, 29), datetime(2019, 3, 10, 2, 30)]
    times += [datetime(1969, 1, 1), None]
    formats = [
        ("ns", None, True),
        ("ns", None, False),
        ("ns", "UTC", False),
        ("ms", "UTC", False),
    ]
    for index, (unit, stored_tz, int96) in enumerate(formats):
        table = pa.table(
            {"Pickup_DateTime": pa.array(times, pa.timestamp(unit, stored_tz))}
        )
        pq.write_table(
            table, tmp_path / f"{index}.parquet", use_deprecated_int96_timestamps=int96
        )
    loaded, _ = load_deliveries(spark, str(tmp_path), RIDE_HAIL_SCHEMA, out, "timed")
    assert Counter(row.pickup_datetime for row in loaded.collect()) == Counter(
        times * len(formats)
    )


def test_failed_casts_are_counted(spark, tmp_path, out):
    columns = {
        "miles": ["1,5", "2.5", None, "far"],
        "zone": pa.array([1, 2, 3, 4], pa.uint32()),
    }
    pq.write_table(pa.table(columns), tmp_path / "a+b.parquet")
    loaded, status = load_deliveries(
        spark, str(tmp_path), "zone long, miles double", out, "lossy"
    )
    assert loaded.collect() == [(1, None), (2, 2.5), (3, None), (4, None)]
    assert status.collect() == [
        (f"file://{tmp_path}/a+b.parquet", "loaded", 4, 3, 2, None)
    ]


def test_rejected_values_are_recorded_with_location_until_fixed(
    spark, tmp_path, out, either_join
):
    def load_and_get_rejects(**files: dict) -> list[tuple]:
        for name, columns in files.items():
            pq.write_table(
                pa.table(columns), inbox / f"{name}.parquet", row_group_size=2
            )
        _, status = load_deliveries(
            spark, str(inbox), "zone long, miles double", out, "mended"
        )
        rejected = sorted(read_rejected_values(spark, out, "mended").collect())
        reported_counts = Counter(
            dict(status.select("file", "unconverted_values").collect())
        )
        assert Counter(row.file for row in rejected) == reported_counts
        return [(Path(file).stem, *details) for file, *details in rejected]

    # Synthetic data with deliberately invalid values.
    (inbox := tmp_path / "in box+1").mkdir()
    assert load_and_get_rejects(
        a={"zone": [41.0, None, 7.0, 41.7, float("nan")]},
        b={"zone": ["n/a", " 41 "], "miles": ["far", "1,5"]},
        c={"zone": [3.0]},
        d={"zone": [0.5]},
    ) == [
        ("a", 3, "zone", "41.7", "lossy"),
        ("a", 4, "zone", "NaN", "unreadable"),
        ("b", 0, "miles", "far", "unreadable"),
        ("b", 0, "zone", "n/a", "unreadable"),
        ("b", 1, "miles", "1,5", "unreadable"),
        ("d", 0, "zone", "0.5", "lossy"),
    ]
    assert load_and_get_rejects(**dict.fromkeys("abd", {"zone": [41]})) == []


def test_column_names_may_contain_spaces_and_special_characters(spark, tmp_path, out):
    pickup_time = datetime(2019, 7, 1, 13, 37, 29)
    columns = {
        "pick-up time": pa.array([pickup_time], pa.timestamp("ns")),
        "zone no.": [41.5],
    }
    pq.write_table(pa.table(columns), tmp_path / "a.parquet")
    schema = "`pick-up time` timestamp_ntz, `zone no.` long"
    loaded, _ = load_deliveries(spark, str(tmp_path), schema, out, "oddly_named")
    assert loaded.collect() == [(pickup_time, None)]
    assert read_rejected_values(spark, out, "oddly_named").first()[2:4] == (
        "zone no.",
        "41.5",
    )


@pytest.mark.parametrize("skipped", [0, 2])
def test_files_with_mixed_schemas_load_exactly_once(
    spark, tmp_path, out, monkeypatch, skipped
):
    monkeypatch.setattr(deliveries, "MAX_SKIPPED_FILES", skipped)
    for n, dtype in enumerate([pa.int32(), pa.int64(), pa.float64(), pa.string()] * 3):
        pq.write_table(
            pa.table({"zone": pa.array([n, n]).cast(dtype)}),
            tmp_path / f"{n:x}.parquet",
        )
    loaded, status = load_deliveries(
        spark, str(tmp_path), "zone long", out, "alternating"
    )
    assert Counter(row.zone for row in loaded.collect()) == dict.fromkeys(range(12), 2)
    assert [(row.status, row.rows) for row in status.collect()] == [("loaded", 2)] * 12


def test_rows_from_partially_corrupt_file_are_never_written(
    spark, inbox, out, monkeypatch
):
    feed = inbox / "fhvhv_2019"
    table = "fhvhv_2019_later"
    saved_dfs = []
    town.write_file(
        feed / "torn.parquet", table, town.tables()[table], row_group_size=50
    )
    corrupt_last_row_group(feed / "torn.parquet")
    monkeypatch.setattr(deliveries, "save_table", lambda df, *_: saved_dfs.append(df))
    load_deliveries(spark, str(feed), RIDE_HAIL_SCHEMA, out, "never_torn")
    (saved_df,) = saved_dfs
    assert_complete_2019_feed(saved_df)


def test_table_is_emptied_when_every_file_fails_to_load(spark, inbox, tmp_path, out):
    load_deliveries(spark, str(inbox / "fhvhv_2024"), RIDE_HAIL_SCHEMA, out, "replaced")
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "only.parquet").touch()
    load_deliveries(spark, str(tmp_path / "bad"), RIDE_HAIL_SCHEMA, out, "replaced")
    assert spark.table("replaced").count() == 0


def test_conform_to_schema_ignores_case_and_fills_missing_columns(frame):
    df = frame("ZoneID string, extra int", [("7", 1), ("seven", 2)])
    assert conform_to_schema(df, "zoneid bigint, fee double").collect() == [
        (7, None),
        (None, None),
    ]


def test_republishing_trips_overwrites_both_outputs(
    spark, sample_dir, town_dir, out, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    trips.trips_with_period(spark, sample_dir, out)
    labeled = trips.trips_with_period(spark, town_dir, out)
    expected = run_sql(town_dir, build_standalone_sql("trips_with_period"))
    assert_same_rows(labeled, expected)
    unlabeled = expected.drop_columns(["time_period", "day_type"])
    assert_same_rows(spark.table("cleaned_trips"), unlabeled)


def test_rejected_rows_are_quarantined_with_reason(spark, town_dir, out):
    trips.cleaning_audit(spark, town_dir, out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.columns == [*town.make_trip(), "outcome"]
    reason_counts = {
        "pickup_outside": 3,
        "dropoff_outside": 1,
        "bad_fare": 2,
        "bad_distance": 1,
    }
    assert dict(quarantine.groupBy("outcome").count().collect()) == reason_counts


def test_only_the_listed_partitions_are_replaced(spark, frame, out):
    schema = "v int, p string"
    replace_partitions(frame(schema, [(1, "a"), (2, "b"), (3, "c")]), out, "p", "abc")
    mtimes_before = get_modification_times(out, "p=a")
    replace_partitions(frame(schema, [(4, "b")]), out, "p", "bc")
    assert sorted(spark.read.parquet(out).collect()) == [(1, "a"), (4, "b")]
    assert get_modification_times(out, "p=a") == mtimes_before


def test_heatmap_documents_contain_exactly_the_current_cells(
    spark, sample_dir, tmp_path, out
):
    cells = grid.heat_layers(spark, sample_dir, out).toPandas()
    for period, rows in cells.groupby("time_period"):
        layer = read_json(out, "heat", f"{period}.json")
        counts = [count for _, _, count in layer["cells"]]
        assert (layer["period"], layer["max"]) == (period, counts[0])
        assert counts == sorted(counts, reverse=True)
        assert {type(count) for count in counts} == {int}
        assert sorted(layer["cells"]) == sorted(
            rows[["lat", "lon", "trips"]].to_numpy().tolist()
        )

    grid.heat_layers(
        spark, town.write_tables(tmp_path, {"raw_trips": [town.make_trip()] * 10}), out
    )
    assert [file.name for file in Path(out, "heat").glob("[!._]*")] == ["AM_PEAK.json"]


def test_documents_can_be_overwritten_individually(frame, out):
    write_documents(
        frame("id string, v int", [("a/é 1", 1), ("b", 2)]), out, "id || '.json'"
    )
    write_documents(frame("id string, v int", [("b", None)]), out, "id || '.json'")
    assert read_json(out, "a", "é 1.json") == {"id": "a/é 1", "v": 1}
    assert read_json(out, "b.json") == {"id": "b", "v": None}


def test_documents_are_written_through_hadoop(frame, mounted, tmp_path):
    for version in (1, 2):
        write_documents(frame("v int", [(version,)]), f"{mounted}/out", "'only.json'")
    assert read_json(tmp_path, "out", "only.json") == {"v": 2}


def test_path_traversal_in_document_and_partition_names_is_rejected(frame, out):
    with pytest.raises(ValueError, match="lead out"):
        write_documents(frame("id string", [("../escaped",)]), out, "id")
    with pytest.raises(ValueError, match="plain names"):
        replace_partitions(frame("v int, p string", []), out, "p", ["a/../.."])


def test_document_must_be_a_single_complete_json_object(frame):
    valid = ['{"k": 1}', ' \n{ "other": [1], "k": 1 }\n']
    # Synthetic invalid documents.
    invalid = [
        None,
        "",
        " ",
        "null",
        "1",
        '{"k": 1',
        '{"k": 1} x',
        '[{"k": 1}]',
        "{'k': 1}",
    ]
    invalid += [
        '{"k": 1}{"k": 1}',
        '{"k": 1},{}',
        '{"k": 1}]',
        '{"k": 1, "a": [',
        '{"k": NaN}',
    ]
    bodies = frame("no int, body string", enumerate(valid + invalid))
    parsed = [
        row.document for row in sorted(parse_json_bodies(bodies, "k bigint").collect())
    ]
    assert parsed == [(1,)] * len(valid) + [None] * len(invalid)


def test_parsing_fuzzed_json_matches_a_strict_parser(frame):
    def parse_strict(body: str) -> tuple | None:
        try:
            document = json.loads(body)
        except ValueError:
            return None
        return (document.get("k"),) if isinstance(document, dict) else None

    # Synthetic corruption, including injection attempts that close and reopen any JSON wrapper.
    valid = '{"k": 1, "a": [{"b": "]}"}, [2]]}'
    rng = random.Random(1)
    fragments = [
        *'[]{},: "1',
        valid,
        '],"x":[1',
        '],"parsed":[',
        '{"_seal":"0"}',
        '"a":',
        "{}",
        "]}",
    ]
    prefixes = [valid[:end] for end in range(len(valid) + 1)] + [valid] * 30
    bodies = [
        p + "".join(rng.choices(fragments, k=n))
        for p in prefixes
        for n in [*range(6)] * 15
    ]
    parsed = parse_json_bodies(
        frame("no int, body string", enumerate(bodies)), "k bigint"
    )
    assert [row.document for row in sorted(parsed.collect())] == list(
        map(parse_strict, bodies)
    )


def test_csv_round_trip_preserves_row_order_and_special_strings(spark, frame, out):
    texts = [None, "", " ", " a, b ", 'say "hi"', '""', "tail\\"]
    texts += ["l1\nl2", "c\r\nr", "Sévi", "#", "null"]
    rows = [
        (row_number, text, row_number / 3)
        for row_number, text in enumerate(texts, start=1)
    ]
    schema = "no bigint, text string, third double"
    for batch in (rows[:2], rows[::-1]):
        write_ordered_csv(frame(schema, batch), out, "t.csv", ["no"])
    assert read_ordered_csv(spark, f"{out}/t.csv", schema).collect() == [
        (r[0], *r) for r in rows
    ]
    with Path(out, "t.csv").open(encoding="utf-8", newline="") as file:
        assert [record["text"] for record in csv.DictReader(file)] == [
            text or "" for text in texts
        ]


def test_scratch_cleanup_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "theirs").touch()
    folder = Folder(spark, str(tmp_path))
    with folder.scratch() as scratch_name:
        (tmp_path / scratch_name).touch()
    assert [file.name for file in tmp_path.iterdir()] == ["theirs"]
