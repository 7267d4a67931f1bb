"""Jobs that count trips on the 0.01 degree grid."""

from pyspark.sql import DataFrame, SparkSession

from zonelab.operators.demand import (
    cell_demand,
    distinct_route_estimates,
    heat_cells,
    frequent_routes,
    pickups_per_cell,
    route_volumes,
)
from zonelab.operators.trips import filter_has_pickup_time
from zonelab.plans.trips import read_trips
from zonelab.runtime import materialize, resolve_output_folder
from zonelab.sources.publications import write_heat_layers
from zonelab.sources.tables import save_table

MIN_ROUTE_TRIPS = 20


def zone_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the model training table: pickups per cell, hour, weekday and month."""
    demand = cell_demand(read_trips(spark, data_dir))
    return save_table(demand, resolve_output_folder(spark, output_dir), "zone_demand")


def od_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the origin-destination matrix for cell pairs with at least 20 trips."""
    routes = route_volumes(read_trips(spark, data_dir), min_trips=MIN_ROUTE_TRIPS)
    return save_table(routes, resolve_output_folder(spark, output_dir), "od_matrix")


def heat_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a heatmap layer for each period and return the heatmap cells."""
    cells = materialize(heat_cells(pickups_per_cell(read_trips(spark, data_dir))))
    write_heat_layers(cells, resolve_output_folder(spark, output_dir))
    return cells


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of pickup cells and cell-to-cell routes by period and month."""
    trips = filter_has_pickup_time(read_trips(spark, data_dir))
    return distinct_route_estimates(trips, "time_period", "pickup_month")


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cell-to-cell routes that account for at least 0.1% of all trips."""
    return frequent_routes(read_trips(spark, data_dir))
