"""Jobs for exploratory analysis of the cleaned trips."""

from pyspark.sql import DataFrame, SparkSession

from zonelab.functions.registry import register_functions
from zonelab.operators.profiling import (
    approx_quartiles,
    describe,
    histogram,
    period_totals,
    volume_overview,
)
from zonelab.operators.trips import clean_trips, filter_valid_trips, with_calendar
from zonelab.plans.trips import read_trips
from zonelab.sources.inputs import read_input

PROFILED_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "trip_distance",
    "fare_amount",
    "passenger_count",
    "pickup_hour",
    "pickup_dow",
)

PERIOD_SUMMARY = """
    SELECT time_period, count(*) AS trips, avg(trip_distance) AS avg_dist,
           avg(fare_amount) AS avg_fare, stddev_samp(fare_amount) AS fare_std,
           try_divide(sum(trip_distance), sum(straight_km) / 1.609344) AS detour
    FROM (SELECT *, period_of(pickup_hour) AS time_period,
                 haversine_km(pickup_lat, pickup_lon, dropoff_lat, dropoff_lon) AS straight_km
          FROM {trips})
    GROUP BY time_period
    ORDER BY trips DESC, time_period"""


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles per numeric column."""
    trips = with_calendar(filter_valid_trips(read_input(spark, data_dir, "raw_trips")))
    return describe(trips, PROFILED_COLUMNS)


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of trip distance with 50 equal-width bins."""
    return histogram(read_trips(spark, data_dir), "trip_distance")


def demand_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, distance and fares by period, and trip volume by hour, weekday and month."""
    return volume_overview(read_trips(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip count, distance, fare and detour ratio per period, busiest first.

    ``detour`` is the ratio of miles driven to straight-line miles. The job is written in SQL, as
    an analyst would write it against the published ``cleaned_trips`` table.
    """
    register_functions(spark)
    return spark.sql(
        PERIOD_SUMMARY, trips=clean_trips(read_input(spark, data_dir, "raw_trips"))
    )


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, trip share, mean distance and mean fare, per period and overall."""
    return period_totals(read_trips(spark, data_dir))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance and fare quartiles in a single scan, within 0.001 relative rank error."""
    return approx_quartiles(
        read_trips(spark, data_dir), ["trip_distance", "fare_amount"]
    )
