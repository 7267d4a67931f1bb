"""Test that casts to declared types never silently change values. Invalid values are synthetic."""

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import town
from tests.comparing import assert_same_rows, run_sql
from zonelab.plain_sql import build_standalone_sql
from zonelab.plans.loading import delivery_type_audit
from zonelab.sources import deliveries
from zonelab.sources.conversions import LOSSY, UNREADABLE, build_conversions
from zonelab.sources.deliveries import load_deliveries

# (stored type, declared type) -> {input value: converted value or failure reason}
CASES = {
    ("double", "bigint"): {
        41.0: 41,
        -0.0: 0,
        -(2.0**63): -(2**63),
        41.7: LOSSY,
        -5e-324: LOSSY,
        2.0**63: UNREADABLE,
        math.nan: UNREADABLE,
        -math.inf: UNREADABLE,
    },
    ("string", "bigint"): {
        **dict.fromkeys([" 41 ", "0041", "+41", "0" * 30 + "41"], 41),
        str(-(2**63)): -(2**63),
        **dict.fromkeys(
            ["", " ", "Y", "41.0", "\t41", "41\n", "４１", str(2**63)], UNREADABLE
        ),
    },
    ("bigint", "double"): {2**53: 2.0**53, 2**53 + 1: LOSSY, 2**63 - 1: LOSSY},
    ("bigint", "int"): {7: 7, 2**31: UNREADABLE},
    ("decimal(5,2)", "bigint"): {Decimal("3.00"): 3, Decimal("3.25"): LOSSY},
    ("double", "float"): {0.5: 0.5, math.inf: math.inf, 0.1: LOSSY, 1e300: LOSSY},
    ("int", "boolean"): {0: False, 1: True, 2: LOSSY},
    ("int", "string"): {1: "1"},
    ("timestamp_ntz", "date"): {
        datetime(2019, 3, 1): date(2019, 3, 1),
        datetime(2019, 3, 1, 8): LOSSY,
    },
}


@pytest.mark.parametrize(("stored", "declared"), CASES)
def test_conversion_is_lossless_or_returns_null(frame, stored, declared):
    cases = CASES[stored, declared]
    df = frame(f"V {stored}", [(value,) for value in (*cases, None)])
    conversion = build_conversions(df, f"v {declared}")["v"]
    expected = [
        (None, v) if v in (LOSSY, UNREADABLE) else (v, "exact") for v in cases.values()
    ]
    actual = df.select(conversion.value, conversion.outcome).collect()
    assert actual == [*expected, (None, "null")]


def test_fractional_zone_is_loaded_as_null_and_reported(spark, tmp_path, out):
    (tmp_path / "in").mkdir()
    pq.write_table(
        pa.table({"zone": [41.0, 41.7, None]}), tmp_path / "in" / "a.parquet"
    )
    loaded, status = load_deliveries(
        spark, f"{tmp_path}/in", "zone bigint", out, "fractional"
    )
    assert loaded.collect() == [(41,), (None,), (None,)]
    assert status.select("rows", "null_values", "unconverted_values").collect() == [
        (3, 2, 1)
    ]


@pytest.mark.usefixtures("either_join")
def test_files_with_mixed_schemas_are_loaded_exactly_once(spark, tmp_path, out):
    (tmp_path / "in").mkdir()
    dtypes = [pa.int32(), pa.int64(), pa.float64(), pa.string()]
    for index in range(40):
        zones = pa.array([index, index]).cast(dtypes[index % 4])
        pq.write_table(
            pa.table({"zone": zones}), tmp_path / "in" / f"é {index:02}%20.parquet"
        )
    loaded, status = load_deliveries(
        spark, f"{tmp_path}/in", "zone bigint", out, "alternating"
    )
    assert sorted(row.zone for row in loaded.collect()) == sorted([*range(40)] * 2)
    assert status.select("status", "rows").collect() == [("loaded", 2)] * 40


def test_load_fails_if_file_is_corrupted_between_passes(
    spark, tmp_path, out, monkeypatch
):
    (tmp_path / "in").mkdir()
    file = tmp_path / "in" / "a.parquet"
    original_save = deliveries.save_table
    pq.write_table(pa.table({"zone": [1, 2]}), file)
    load_deliveries(spark, str(file.parent), "zone bigint", out, "interrupted")

    def corrupt_and_save(*args):
        file.write_bytes(b"\0" * file.stat().st_size)
        return original_save(*args)

    monkeypatch.setattr(deliveries, "save_table", corrupt_and_save)
    with pytest.raises(OSError, match="2 rows, not 0"):
        load_deliveries(spark, str(file.parent), "zone bigint", out, "interrupted")
    assert spark.table("interrupted").collect() == [(1,), (2,)]


def test_audit_quarantines_invalid_rows_once_with_original_values(spark, tmp_path, out):
    def make_trip(fee, flag, month: str) -> tuple:
        return (None, None, 1, 2, 3.0, 9.0, fee, flag, month)

    valid = [make_trip(2.0, " 1", "2019-04"), make_trip(None, None, "2019-05")]
    invalid = [
        *[make_trip(2.25, "Y", "2019-05")] * 2,
        make_trip(2.0**63, "0", "2019-03"),
    ]
    tables = {
        "fhvhv_2019_early": [make_trip(2, 1, "2019-03")],
        "fhvhv_2019_later": valid + invalid,
    }
    data_dir = town.write_tables(tmp_path / "data", tables)
    for _ in range(2):
        report = delivery_type_audit(spark, data_dir, out)
    assert_same_rows(
        report, run_sql(data_dir, build_standalone_sql("delivery_type_audit"))
    )
    assert {row.file_month for row in report.collect() if row.delivery_ok} == {
        "2019-04"
    }

    quarantined = spark.read.parquet(
        f"{out}/type_quarantine/fhvhv_2019_later"
    ).collect()
    assert Counter(row[:-1] for row in quarantined) == Counter(invalid)
    assert {row.airport_fee: row.problems for row in quarantined} == {
        2.25: {"airport_fee": LOSSY, "wav_match_flag": UNREADABLE},
        2.0**63: {"airport_fee": UNREADABLE},
    }
    assert spark.read.parquet(f"{out}/type_quarantine/fhvhv_2019_early").collect() == []
