"""Jobs that map the five eras to a common set of zones and audit the result."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from zonelab.operators.dispersion import borough_audit
from zonelab.operators.feeds import (
    ERA_TABLE_SCHEMA,
    count_by_zone,
    flows_between_zones,
    harmonize,
    merged_era_table,
    reconcile,
)
from zonelab.operators.zones import ZoneIndex, shape_centroids
from zonelab.plans.trips import read_trips
from zonelab.runtime import resolve_output_folder, run_concurrently
from zonelab.sources.csv_files import read_ordered_csv, write_ordered_csv
from zonelab.sources.inputs import DataDirWithOutputs, read_eras, read_input
from zonelab.sources.tables import save_table

CSV_FILE = "era_zone_period.csv"


def _read_eras_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    return read_eras(spark, data_dir), read_input(spark, data_dir, "taxi_zones")


def read_era_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the era table from published outputs if given, otherwise compute it from the feeds."""
    if isinstance(data_dir, DataDirWithOutputs):
        return data_dir.read(spark, "era_zone_period")
    return count_by_zone(*_read_eras_and_zones(spark, data_dir))


def publish_era_tables(
    eras: Mapping[str, DataFrame], zones: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the ``zone_centroids`` and ``era_zone_period`` tables, and return the latter."""
    _, demand = run_concurrently(
        zones.sparkSession,
        lambda: save_table(shape_centroids(zones), folder, "zone_centroids"),
        lambda: save_table(count_by_zone(eras, zones), folder, "era_zone_period"),
    )
    return demand


def export_era_table(demand: DataFrame, folder: str) -> DataFrame:
    """Write the era table to a single sorted CSV file and read it back with record numbers."""
    sort_columns = ["era", "period", "zone_id", "lat", "lon", "zone_name", "borough"]
    write_ordered_csv(demand, folder, CSV_FILE, sort_columns)
    return read_ordered_csv(
        demand.sparkSession, f"{folder}/{CSV_FILE}", ERA_TABLE_SCHEMA
    )


def zone_centroids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the zone dimension table: each shape's id, name, borough and centroid."""
    centroids = shape_centroids(read_input(spark, data_dir, "taxi_zones"))
    return save_table(
        centroids, resolve_output_folder(spark, output_dir), "zone_centroids"
    )


def points_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each cleaned pickup to every zone shape that strictly contains it."""
    pickups = read_trips(spark, data_dir).select(
        "pickup_datetime", "pickup_lat", "pickup_lon"
    )
    zones = read_input(spark, data_dir, "taxi_zones")
    index = ZoneIndex(zones, carry=["zone_id", "zone_name", "borough"])
    return index.join(pickups, "pickup_lat", "pickup_lon")


def harmonized_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize pickups from all five eras to one schema, applying each feed's validity filters."""
    return harmonize(*_read_eras_and_zones(spark, data_dir))


def era_zone_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the era table: pickups per era, period and zone."""
    return publish_era_tables(
        *_read_eras_and_zones(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def era_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the era table to a sorted CSV file and read it back."""
    return export_era_table(
        read_era_demand(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def merged_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the era table, merging shapes that share a zone id to avoid double counting."""
    return merged_era_table(*_read_eras_and_zones(spark, data_dir))


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by origin and destination zone for all five eras."""
    return flows_between_zones(*_read_eras_and_zones(spark, data_dir))


def borough_share_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the era table: the central borough's percentage, trips and zones served per era."""
    return borough_audit(read_era_demand(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source row counts by outcome: filtered, missing zone, unknown zone or counted."""
    return reconcile(*_read_eras_and_zones(spark, data_dir))
