"""Expose scalar expressions as Spark SQL functions for queries on the library's named tables."""

from pyspark.sql import SparkSession

from zonelab.functions.calendar import day_type, time_period_of
from zonelab.functions.geo import haversine_km, snap_to_grid
from zonelab.functions.labels import parse_zone_id

SQL_FUNCTIONS = {
    "period_of(pickup_hour BIGINT)": time_period_of("pickup_hour"),
    "day_type(day_of_week BIGINT)": day_type("day_of_week"),
    "parse_zone_id(reported STRING)": parse_zone_id("reported"),
    "snap_to_grid(coordinate DOUBLE)": snap_to_grid("coordinate"),
    "haversine_km(lat_a DOUBLE, lon_a DOUBLE, lat_b DOUBLE, lon_b DOUBLE)": haversine_km(
        "lat_a", "lon_a", "lat_b", "lon_b"
    ),
}


def register_functions(spark: SparkSession) -> None:
    """Register the SQL functions in a session. Spark inlines them, so they run like built-ins."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
