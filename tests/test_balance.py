"""Test zone balance against hand-computed results for zones along a line."""

import pytest

from zonelab.operators.balance import zone_balance

TRIPS_SCHEMA = "time_period string, pickup_lon double, dropoff_lon double"
CENTERS_SCHEMA = "time_period string, cluster_id bigint, centroid_lon double"


@pytest.mark.usefixtures("either_join")
def test_zone_balance_handles_ties_empty_zones_and_missing_layouts(frame):
    trip_rows = [("NIGHT", 0, 0.1), ("NIGHT", 0, 2), ("NIGHT", 0, 2), ("MIDDAY", 1, 2)]
    trips = frame(TRIPS_SCHEMA, trip_rows).selectExpr(
        "*", "0D AS pickup_lat", "0D AS dropoff_lat"
    )
    center_rows = [
        ("AM_PEAK", 5, 0),
        ("AM_PEAK", 3, 2),
        ("AM_PEAK", 9, 50),
        ("NIGHT", 1, 1),
    ]
    centers = frame(CENTERS_SCHEMA, [*center_rows, ("PM_PEAK", 1, 1)]).selectExpr(
        "*", "0D AS centroid_lat"
    )
    assert sorted(zone_balance(trips, centers).collect()) == [
        ("adaptive", "NIGHT", 1, 3, 3, 3, 0, 1),
        ("static", "MIDDAY", 3, 1, 1, 1, 0, 1),
        ("static", "MIDDAY", 5, 0, 0, 0, 0, 1),
        ("static", "MIDDAY", 9, 0, 0, 0, 0, 1),
        ("static", "NIGHT", 3, 0, 2, 0, 2, 1 / 3),
        ("static", "NIGHT", 5, 3, 1, 1, -2, 1 / 3),
        ("static", "NIGHT", 9, 0, 0, 0, 0, 1 / 3),
    ]
