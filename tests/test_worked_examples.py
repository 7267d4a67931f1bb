"""Report tests on a synthetic one-street dataset, small enough to compute every metric by hand.

The street runs due north, so distances are differences in ``y``. Zone 1, in the central borough,
is centered on y = 1 and zone 2 on y = 5. The morning center is at y = 1, all others at y = 4.
"""

import json
import math
from datetime import datetime

import pytest

from tests import town
from zonelab.jobs import JOBS
from zonelab.runtime import run_concurrently
from zonelab.vocabulary import PERIODS

GRID_STEP_KM = 6371 * math.radians(1 / 64)
GRID_STEP_MILES = GRID_STEP_KM / 1.609344
OLD, NEW = "yellow_2015", "yellow_2024"

EXPECTED_RESULTS = {
    "feed_reconciliation": [
        *(
            (era, 0, 0, 0, 0, 0, 0)
            for era in ("fhvhv_2019", "fhvhv_2024", "green_2015")
        ),
        (OLD, 10, 1, 1, 0, 8, 8),
        (NEW, 7, 1, 1, 1, 4, 4),
    ],
    "demand_volatility": [
        ("all", OLD, "AM_PEAK", "NIGHT", 0.5, 2 * GRID_STEP_KM),
        ("all", NEW, "AM_PEAK", "NIGHT", 1, 4 * GRID_STEP_KM),
        ("manhattan", OLD, "AM_PEAK", "NIGHT", 0, 0),
    ],
    "gain_vs_volatility": [
        ("all", OLD, "NIGHT", 0.5, 2 * GRID_STEP_KM, 50),
        ("all", NEW, "NIGHT", 1, 4 * GRID_STEP_KM, 75),
    ],
    "zone_share_shift": [
        ("time", 1, 4, 1, 0.5, 0.25, -0.25),
        ("time", 2, 4, 3, 0.5, 0.75, 0.25),
    ],
    "era_summary": [
        (OLD, 8, 0.5, 1.5 * GRID_STEP_KM, 3 * GRID_STEP_KM, 25, None),
        (NEW, 4, 0.25, 0, 3 * GRID_STEP_KM, 37.5, None),
    ],
    "era_contrasts": [("time", OLD, NEW, 25, 37.5, 1.5 * GRID_STEP_KM, 0)],
    "baseline_choice": [
        ("AM_PEAK", "AM_PEAK", 5, 1.3 * GRID_STEP_KM, 18.5 / 9 * GRID_STEP_KM, False),
        ("AM_PEAK", "NIGHT", 5, 2.3 * GRID_STEP_KM, 17.5 / 9 * GRID_STEP_KM, True),
        ("NIGHT", "AM_PEAK", 4, 3 * GRID_STEP_KM, 18.5 / 9 * GRID_STEP_KM, False),
        ("NIGHT", "NIGHT", 4, 1.5 * GRID_STEP_KM, 17.5 / 9 * GRID_STEP_KM, True),
    ],
    "zone_snap_error": [
        ("AM_PEAK", 4, GRID_STEP_KM / 8, 9 / 8 * GRID_STEP_KM, GRID_STEP_KM),
        ("NIGHT", 4, 0, 1.5 * GRID_STEP_KM, 1.5 * GRID_STEP_KM),
    ],
    "score_saved_plans": [
        (1, OLD, 1, 1.25 * GRID_STEP_KM, 2 * GRID_STEP_KM, 37.5),
        (1, NEW, 1, 0.75 * GRID_STEP_KM, 3 * GRID_STEP_KM, 75),
    ],
    "period_summary": [
        ("AM_PEAK", 5, 2, 9.5, 0, 10 / (33.5 * GRID_STEP_MILES)),
        ("NIGHT", 4, 2, 9.5, 0, 8 / (20 * GRID_STEP_MILES)),
    ],
}


def street_tables() -> dict[str, list]:
    def get_center(period: str) -> tuple[float, float]:
        return town.to_lon_lat(1, 1 if period == "AM_PEAK" else 4)[::-1]

    def build_layout_json(period: str) -> str:
        lat, lon = get_center(period)
        return json.dumps({"centroids": [{"centroid_lat": lat, "centroid_lon": lon}]})

    pickups_2015 = [(8, y) for y in (1, 1, 1, 5.5, 3)] + [(23, y) for y in (1, 5, 5, 5)]
    pickups_2024 = [
        (2024, 8, 1),
        *[(2024, 23, 2)] * 3,
        (2023, 8, 1),
        (2024, 8, None),
        (2024, 8, 264),
    ]
    return {
        "taxi_zones": [
            ("1", "South", "Manhattan", [[town.box(0, 0, 2, 2)]]),
            ("2", "North", "Uptown", [[town.box(0, 4, 2, 6)]]),
        ],
        "raw_trips": [
            *(
                town.make_trip(datetime(2015, 6, 1, hour), (1, y), (1, 9))
                for hour, y in pickups_2015
            ),
            town.make_trip(fare_amount=-1.0),
        ],
        "yellow_2024": [
            (datetime(year, 6, 1, hour), None, zone, 1, 2.0, 9.5, 1, "2024-06")
            for year, hour, zone in pickups_2024
        ],
        "dispatch_centers": [
            ("all", era, period, 0, *get_center(period))
            for era in (OLD, NEW)
            for period in ("AM_PEAK", "NIGHT")
        ],
        "layout_documents": [
            (period, 1, period, build_layout_json(period)) for period in PERIODS
        ],
    }


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory) -> dict[str, list]:
    data_dir = town.write_tables(tmp_path_factory.mktemp("street"), street_tables())
    jobs = (
        lambda job=job: sorted(JOBS[job](spark, data_dir).collect())
        for job in EXPECTED_RESULTS
    )
    return dict(zip(EXPECTED_RESULTS, run_concurrently(spark, *jobs)))


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_report_matches_hand_computed_values(reports, job):
    assert list(map(tuple, reports[job])) == [
        pytest.approx(r, abs=1e-8) for r in EXPECTED_RESULTS[job]
    ]
