"""Demand on the 0.01 degree grid: pickups per cell and trips between cells.

Cleaning restricts trips to the city's bounding box, so the grid bounds the size of these tables.
Partial aggregation reduces a high-volume cell to one row per task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.functions.geo import snap_to_grid
from zonelab.operators.joins import partition_salt_sql
from zonelab.operators.trips import filter_has_pickup_time

CALENDAR_KEYS = ("pickup_hour", "pickup_dow", "pickup_month")
DEMAND_KEYS = ("lat_bucket", "lon_bucket", *CALENDAR_KEYS)

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def _cell_exprs(prefix: str, lat_alias: str, lon_alias: str) -> tuple[str, str]:
    lat = snap_to_grid(f"{prefix}_lat")
    lon = snap_to_grid(f"{prefix}_lon")
    return f"{lat} AS {lat_alias}", f"{lon} AS {lon_alias}"


_ROUTE = _cell_exprs("pickup", "origin_lat", "origin_lon") + _cell_exprs(
    "dropoff", "dest_lat", "dest_lon"
)


def _count_by(trips: DataFrame, *keys: str, name: str) -> DataFrame:
    return trips.groupBy(*map(F.expr, keys)).agg(F.expr(f"count(*) AS {name}"))


def cell_demand(trips: DataFrame, *keys: str) -> DataFrame:
    """Compute ``trip_count`` per pickup cell, hour, weekday and month for timestamped trips."""
    cell = _cell_exprs("pickup", "lat_bucket", "lon_bucket")
    return _count_by(
        filter_has_pickup_time(trips), *cell, *CALENDAR_KEYS, *keys, name="trip_count"
    )


def month_slots(demand: DataFrame, month: int) -> DataFrame:
    """Generate every hour and weekday slot of a month for each cell with demand in any month.

    ``past_trips`` is the slot's count in the demand table, or null if it has none.
    """
    slots = (
        demand.select("lat_bucket", "lon_bucket")
        .distinct()
        .selectExpr("*", "explode(sequence(0L, 23L)) AS pickup_hour")
        .selectExpr("*", "explode(sequence(1L, 7L)) AS pickup_dow")
        .withColumn("pickup_month", F.lit(month).cast("bigint"))
    )
    month_demand = demand.where(F.col("pickup_month") == month)
    counts = month_demand.select(*DEMAND_KEYS, F.col("trip_count").alias("past_trips"))
    return slots.join(counts, list(DEMAND_KEYS), "left")


def route_volumes(trips: DataFrame, *keys: str, min_trips: int = 1) -> DataFrame:
    """Compute ``trip_volume`` per origin-destination pair with at least ``min_trips`` trips."""
    return _count_by(trips, *keys, *_ROUTE, name="trip_volume").where(
        f"trip_volume >= {min_trips}"
    )


def frequent_routes(trips: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the routes that account for at least ``1 / share_denominator`` of all trips.

    The grid bounds the number of routes, so counting them all takes one scan, as a sketch would,
    and the estimates are exact. The total reuses the shuffle that computes the volumes.
    """
    volumes = _count_by(trips, *_ROUTE, name="estimated_trips")
    total = volumes.agg(F.sum("estimated_trips")).scalar()
    return volumes.withColumn("total_trips", total).where(
        f"estimated_trips * {share_denominator} >= total_trips"
    )


def distinct_route_estimates(trips: DataFrame, *keys: str) -> DataFrame:
    """Count exact ``trips`` and approximate distinct pickup ``cells`` and ``routes`` per group.

    Sketches are merged in two stages using a salt, so no reducer gets all of a group's sketches.
    """
    cell = "origin_lat, origin_lon"
    hll_keys = {"cells": cell, "routes": f"{cell}, dest_lat, dest_lon"}
    sketches = (
        f"hll_sketch_agg(xxhash64({c}), {_SKETCH_BITS}) {n}"
        for n, c in hll_keys.items()
    )
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}" for name in hll_keys
    )
    return (
        trips.selectExpr(*keys, *_ROUTE, f"{partition_salt_sql()} AS bucket")
        .groupBy(*keys, "bucket")
        .agg(F.expr("count(*) AS trips"), *map(F.expr, sketches))
        .groupBy(*keys)
        .agg(F.expr("sum(trips) AS trips"), *map(F.expr, estimates))
    )


def pickups_per_cell(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per ``time_period`` and pickup cell in a batch or streaming DataFrame."""
    return _count_by(
        trips, "time_period", *_cell_exprs("pickup", "lat", "lon"), name="trips"
    )


def heat_cells(cell_counts: DataFrame, min_trips: int = 10) -> DataFrame:
    """Keep cells with at least ``min_trips`` trips and add per-period ``max_trips`` for scaling."""
    cells = cell_counts.where(f"trips >= {min_trips}")
    return cells.selectExpr(
        "*", "max(trips) OVER (PARTITION BY time_period) AS max_trips"
    )
