"""Test data for a small town that covers the known edge cases in the source feeds.

All data is synthetic, including the malformed documents and unparseable IDs.
"""

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from zonelab.runtime import to_arrow_table
from zonelab.sources.schemas import INPUT_SCHEMAS
from zonelab.vocabulary import ERA_LABELS, PERIODS

MONTHS = ("2015-02", "2015-06", "2015-11")


def to_lon_lat(x: float, y: float) -> tuple[float, float]:
    """Convert town grid coordinates to ``(lon, lat)``. Multiples of 0.25 convert exactly."""
    return -74.0 + x / 64, 40.625 + y / 64


def make_ring(*vertices: tuple[float, float]) -> list[tuple[float, float]]:
    return [to_lon_lat(*vertex) for vertex in (*vertices, vertices[0])]


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return make_ring((west, south), (east, south), (east, north), (west, north))


ZONES = [
    ("1", "Moat, Outer", "Manhattan", [[box(0, 0, 4, 4), box(1, 1, 2, 2)]]),
    ("2", ' The "Keep" ', "Manhattan", [[box(1, 1, 2, 2)[::-1]]]),
    (
        "3",
        "Élbow\nBend",
        "manhattan",
        [[make_ring((4, 0), (8, 0), (8, 2), (6, 2), (6, 4), (4, 4))]],
    ),
    ("4", None, None, [[box(0, 5, 1, 6)], [box(2, 5, 4, 7)]]),
    ("5", "", "Manhattan", [[box(5, 5, 7, 7)]]),
    ("5", "Twin\\", "Uptown", [[box(6, 6, 8, 8)]]),
    ("006", "Diamond", "Uptown", [[make_ring((4, 2), (5, 3), (4, 4), (3, 3))]]),
    ("6", None, "Uptown", [[make_ring((4, 2), (5, 3), (4, 4), (3, 3))]]),
    ("7", "Unmapped", "Manhattan", None),
    ("8", "Blank", "Manhattan", []),
]


def make_trip(
    time=datetime(2015, 6, 1, 8), pickup=(3, 0.5), dropoff=(7, 1), **overrides
) -> dict:
    """Build a valid point-level trip record and apply any column overrides."""
    coordinate_columns = (
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
    )
    return {
        "pickup_datetime": time,
        "dropoff_datetime": time and time + timedelta(minutes=9),
        **dict(zip(coordinate_columns, (*to_lon_lat(*pickup), *to_lon_lat(*dropoff)))),
        "trip_distance": 2.0,
        "fare_amount": 9.5,
        "passenger_count": 1,
        "file_month": MONTHS[1],
        **overrides,
    }


def _random_timestamp(rng: random.Random, year: int) -> datetime:
    return datetime(year, 1, 1) + timedelta(seconds=rng.randrange(365 * 86400))


def point_trips(rng: random.Random) -> list[dict]:
    def random_point() -> tuple[float, float]:
        return rng.uniform(-0.5, 8.5), rng.uniform(-0.5, 8.5)

    def random_trip(pickup: tuple[float, float], dropoff: tuple[float, float]) -> dict:
        return make_trip(
            _random_timestamp(rng, 2015),
            pickup,
            dropoff,
            trip_distance=rng.uniform(0.2, 20),
            fare_amount=rng.uniform(3, 70),
            passenger_count=rng.choice([None, 0, 1, 2, 9]),
            file_month=rng.choice(MONTHS),
        )

    random_trips = [random_trip(random_point(), random_point()) for _ in range(700)]
    frequent_routes = (
        [((7, 1), (3, 0.5))] * 50 + [((7, 1), (3, 6))] * 70 + [((3, 6), (3, 6))] * 49
    )
    boundary_points = [
        (0, 2),
        (4, 1),
        (1, 1),
        (1.5, 2),
        (6, 2),
        (4.5, 2.5),
        (3, 3),
        (2.5, 3),
        (5, 2),
    ]
    edge_cases = [
        make_trip(time=None),
        make_trip(datetime(2002, 1, 4, 9, 59, 59)),
        make_trip(datetime(2015, 3, 8, 2, 30)),
        make_trip(datetime(2016, 1, 1)),
        make_trip(
            pickup_latitude=40.5,
            dropoff_longitude=-73.7,
            fare_amount=100.0,
            trip_distance=0.1,
        ),
        make_trip(
            pickup_latitude=40.755,
            pickup_longitude=-73.995,
            trip_distance=50.0,
            fare_amount=2.5,
        ),
        make_trip(pickup_latitude=0.0, pickup_longitude=0.0),
        make_trip(pickup_latitude=math.inf),
        make_trip(pickup_longitude=None, fare_amount=-1.0),
        make_trip(dropoff_latitude=math.nan),
        make_trip(fare_amount=math.nan),
        make_trip(trip_distance=0.0),
        make_trip(fare_amount=None, file_month="2015-12"),
    ]
    # A third of all rows are duplicates of one trip.
    return [
        *random_trips,
        *(random_trip(*route) for route in frequent_routes),
        *(make_trip(pickup=point) for point in boundary_points),
        *edge_cases,
        *[make_trip()] * 450,
    ]


def zone_trips(
    rng: random.Random, year: int, zone_ids: Sequence, extra_values: Sequence
) -> list[tuple]:
    next_year_start = datetime(year + 1, 1, 1)
    edge_case_times = [
        None,
        next_year_start,
        next_year_start - timedelta(seconds=1),
        datetime(year, 3, 10, 2, 30),
    ]
    times = [*(_random_timestamp(rng, year) for _ in range(150)), *edge_case_times * 5]
    rows = [
        (
            time,
            time,
            *rng.choices(zone_ids, k=2),
            3.0,
            12.0,
            *rng.choice(extra_values),
            f"{year}-0{n % 2 + 4}",
        )
        for n, time in enumerate(times)
    ]
    return rows + rows[:10]


def dispatch_centers(rng: random.Random) -> list[tuple]:
    missing_layouts = {
        ("all", "yellow_2015", "NIGHT"),
        ("manhattan", "green_2015", "AM_PEAK"),
    }
    layouts = [
        (s, e, p) for s in ("all", "manhattan") for e in ERA_LABELS for p in PERIODS
    ]
    rows = []
    for layout in (layout for layout in layouts if layout not in missing_layouts):
        centers = [
            to_lon_lat(rng.uniform(0, 8), rng.uniform(0, 8))[::-1] for _ in range(3)
        ]
        centers_with_ids = zip((7, 3, 5, 1, 9), [*centers, centers[0], (40.0, -73.0)])
        rows += [
            (*layout, cluster_id, *center) for cluster_id, center in centers_with_ids
        ]
    return rows


def layout_documents(rng: random.Random) -> list[tuple]:
    def make_centroid(cluster_id: int) -> dict:
        lon, lat = to_lon_lat(rng.uniform(0, 8), rng.uniform(0, 8))
        return {
            "cluster_id": cluster_id,
            "centroid_lat": lat,
            "centroid_lon": lon,
            "trip_count": 5,
        }

    def make_json(*extra_centroids: dict, size: int = 3, k: int | None = 20) -> str:
        centroids = [*map(make_centroid, range(size)), *extra_centroids]
        document = {"k": k, "note": "größer", "centroids": centroids}
        return json.dumps(document, indent=size % 2 or None, ensure_ascii=False)

    shared_json = make_json()
    plans = [
        [
            make_json(),
            make_json(size=40),
            make_json({"centroid_lat": 40.7}),
            make_json(*[make_centroid(8)] * 2, k=15),
        ],
        [
            shared_json,
            shared_json,
            shared_json,
            make_json({"centroid_lat": 41, "centroid_lon": -74}, k=None),
        ],
        [make_json()[:-20], "", None, make_json()],
        [
            make_json() + " trailing",
            f"[{make_json()}]",
            make_json().replace('"', "'"),
            f"{make_json()},{make_json()}",
        ],
        [make_json(size=0), "{}", "null"],
    ]
    return [
        (f"plans/{plan_id}/{period}/centroids.json", plan_id, period, text)
        for plan_id, bodies in enumerate(plans, start=2**40)
        for period, text in zip(PERIODS, bodies)
    ]


def tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    zone_ids = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 264, -1, None]
    zone_id_strings = [
        "1",
        " 2 ",
        "0003",
        "+4",
        "5",
        "6",
        "7",
        "",
        "n/a",
        "1.0",
        "\t1",
        "１",
        "9" * 24,
        None,
    ]
    fhvhv_extras = [(2.5, "Y"), (None, " "), (0.0, None)]
    return {
        "raw_trips": point_trips(rng),
        "green_2015": zone_trips(rng, 2015, zone_id_strings, [(1,)]),
        "yellow_2024": zone_trips(rng, 2024, zone_ids, [(1,), (None,)]),
        "fhvhv_2019_early": zone_trips(
            rng, 2019, zone_ids[:5], [(2, 1), (0, 0), (None, None)]
        ),
        "fhvhv_2019_later": zone_trips(rng, 2019, zone_ids, fhvhv_extras),
        "fhvhv_2024": zone_trips(rng, 2024, zone_ids, fhvhv_extras),
        "taxi_zones": ZONES,
        "dispatch_centers": dispatch_centers(rng),
        "layout_documents": layout_documents(rng),
    }


def sparse_tables() -> dict[str, list]:
    """Return a variant of the input tables with sparse and missing data.

    Midday pickups share a latitude, the evening has one pickup, the night only duplicates and the
    morning none. One era is empty, one has no Manhattan pickups, and most lack a morning layout.
    """
    full_tables = tables()
    collinear_trips = [
        make_trip(datetime(2015, 11, 1, 12), (n**0.5, 0.5)) for n in range(1, 41)
    ]
    evening_trip = make_trip(datetime(2015, 11, 1, 17), (1.5, 1.5))
    night_trip = make_trip(None, (3, 6))
    return full_tables | {
        "raw_trips": [*collinear_trips, evening_trip, *[night_trip] * 60],
        "green_2015": full_tables["green_2015"][:3],
        "yellow_2024": [],
        "fhvhv_2019_early": [],
        "fhvhv_2024": [
            row for row in full_tables["fhvhv_2024"] if row[2] in (3, 4, None)
        ],
        "dispatch_centers": [
            row
            for row in full_tables["dispatch_centers"]
            if row[2] != "AM_PEAK" or row[1] == "fhvhv_2024"
        ],
    }


def write_file(path: Path, table: str, rows: Sequence, **options) -> None:
    """Write tuple or dict rows to a Parquet file using the input table's schema."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[table])
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(records, schema), path, **options)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, Sequence], parts: Sequence[int] = (0, 1)
) -> str:
    """Split each table into two part files, write those in ``parts``, and return the directory."""
    for table in INPUT_SCHEMAS:
        for part in parts:
            path = data_dir / f"{table}.parquet" / f"part-{part}.parquet"
            write_file(path, table, rows_by_table.get(table, [])[part::2])
    return str(data_dir)
