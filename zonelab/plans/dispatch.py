"""Jobs that evaluate the proposed per-period layouts against actual pickup locations."""

from pyspark.sql import DataFrame, SparkSession

from zonelab.operators.balance import zone_balance
from zonelab.operators.gain import (
    GAIN_FIGURES,
    compare_baselines,
    dispatch_gain,
    estimate_dispatch_gain,
    gain_by_zone,
    snap_error,
    with_dispatch_distances,
    with_report_summary,
)
from zonelab.operators.handover import handover_shares
from zonelab.operators.nearest_grid import GridIndex
from zonelab.operators.trips import filter_has_pickup_time
from zonelab.plans.trips import read_trips
from zonelab.runtime import resolve_output_folder
from zonelab.sources.inputs import read_input, read_trip_layouts
from zonelab.sources.publications import read_routing_summary, write_routing_summary
from zonelab.vocabulary import BASELINE_PERIOD


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trip's nearest center and its distance in the per-period and morning layouts."""
    pickups = read_trips(spark, data_dir).select(
        "pickup_datetime", "pickup_lat", "pickup_lon", "time_period"
    )
    return with_dispatch_distances(
        pickups, read_trip_layouts(spark, data_dir), ids=True
    )


def dispatch_gain_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the proposed layouts' routing summary and return it with the headline gain."""
    folder = resolve_output_folder(spark, output_dir)
    layouts = read_trip_layouts(spark, data_dir)
    gain = dispatch_gain(read_trips(spark, data_dir), layouts, search=GridIndex)
    write_routing_summary(gain, folder, BASELINE_PERIOD)
    return with_report_summary(read_routing_summary(spark, folder)).select(
        "time_period", "period_order", *GAIN_FIGURES, "headline_pct"
    )


def sampled_dispatch_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each period's gain from a 5% sample, for fast iteration on layouts."""
    return estimate_dispatch_gain(
        read_trips(spark, data_dir), read_trip_layouts(spark, data_dir)
    )


def baseline_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the period whose layout performs best as a static all-day baseline."""
    return compare_baselines(
        read_trips(spark, data_dir), read_trip_layouts(spark, data_dir)
    )


def daily_dispatch_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain per date and period, to check for weekend and seasonal effects."""
    trips = filter_has_pickup_time(read_trips(spark, data_dir))
    trips_with_date = trips.selectExpr("*", "date(pickup_datetime) AS pickup_date")
    group_keys = ("pickup_date", "time_period", "day_type")
    return dispatch_gain(
        trips_with_date, read_trip_layouts(spark, data_dir), group_keys
    )


def zone_dispatch_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain per zone and period, to show where dispatch distances improve or worsen."""
    zones = read_input(spark, data_dir, "taxi_zones")
    return gain_by_zone(
        read_trips(spark, data_dir), zones, read_trip_layouts(spark, data_dir)
    )


def zone_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each morning zone's trips are distributed across their own period's zones.

    If most map to a single zone despite center drift, that explains a small gain.
    """
    return handover_shares(
        read_trips(spark, data_dir), read_trip_layouts(spark, data_dir)
    )


def dispatch_zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count internal, outbound and inbound trips per zone in the per-period and morning layouts.

    Zone-based routing is only feasible if many trips are internal and inflow matches outflow.
    """
    return zone_balance(read_trips(spark, data_dir), read_trip_layouts(spark, data_dir))


def zone_snap_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error from snapping pickups to zone centroids, as the era comparison does."""
    zones = read_input(spark, data_dir, "taxi_zones")
    return snap_error(
        read_trips(spark, data_dir), zones, read_trip_layouts(spark, data_dir)
    )
