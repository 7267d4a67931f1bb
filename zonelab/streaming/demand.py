"""Streaming jobs that incrementally update the trip and demand tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.functions.calendar import truncate_to_hour
from zonelab.operators.demand import heat_cells, pickups_per_cell
from zonelab.operators.feeds import ZONE_FEEDS, count_pickups, harmonize, place_counts
from zonelab.operators.joins import join_lookup
from zonelab.operators.trips import label_trips
from zonelab.operators.zones import shape_centroids, zone_shapes
from zonelab.runtime import materialize, resolve_output_folder
from zonelab.sources.inputs import read_eras, read_input, stream_input
from zonelab.sources.publications import write_heat_layers
from zonelab.streaming.sinks import run_available_now, upsert_stream_aggregates

# Maximum files per micro-batch. Limits the work lost if a run is interrupted during a backlog.
FILES_PER_BATCH = 10_000


def stream_trip_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean and label incoming trips, and append them to a Parquet folder."""
    folder = resolve_output_folder(spark, output_dir)
    name = "live_trips"
    trips = label_trips(stream_input(spark, data_dir, "raw_trips", files_per_batch))
    writer = trips.writeStream.format("parquet").option("path", f"{folder}/{name}")
    run_available_now(spark, writer, folder, name)
    return spark.read.schema(trips.schema).parquet(f"{folder}/{name}")


def stream_heat_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Refresh the heatmap layers after each batch. Counts accumulate from a cell's first trip."""
    folder = resolve_output_folder(spark, output_dir)
    trips = label_trips(stream_input(spark, data_dir, "raw_trips", files_per_batch))

    def refresh_layers(counts: DataFrame) -> None:
        write_heat_layers(heat_cells(counts), folder, replace_all=False)

    keys = ["time_period", "lat", "lon"]
    counts = upsert_stream_aggregates(
        pickups_per_cell(trips), keys, folder, "live_cells", after_batch=refresh_layers
    )
    return heat_cells(counts)


def stream_hourly_zone_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly ride-hail pickup counts per zone, including late-arriving trips."""
    era = "fhvhv_2024"
    feed = ZONE_FEEDS[era]
    pickups = (
        stream_input(spark, data_dir, era, files_per_batch)
        .where(feed.in_era())
        .selectExpr(
            f"{feed.pickup} AS zone_id", f"{truncate_to_hour(feed.time)} AS hour_start"
        )
    )
    valid_zones = zone_shapes(read_input(spark, data_dir, "taxi_zones")).select(
        "zone_id"
    )
    keys = ["zone_id", "hour_start"]
    counts = (
        join_lookup(pickups, valid_zones, ["zone_id"], "left_semi")
        .groupBy(keys)
        .agg(F.count("*").alias("trips"))
    )
    folder = resolve_output_folder(spark, output_dir)
    return upsert_stream_aggregates(
        counts, keys, folder, "live_zone_hours", partition="month(hour_start)"
    )


def stream_era_zone_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the era table from all six trip feeds, even if some feeds lag behind others."""
    eras = read_eras(
        spark, data_dir, partial(stream_input, files_per_batch=files_per_batch)
    )
    zones = read_input(spark, data_dir, "taxi_zones")
    return upsert_stream_aggregates(
        count_pickups(harmonize(eras, zones)),
        ["era", "period", "zone_id"],
        resolve_output_folder(spark, output_dir),
        "live_era_zone_period",
        finish=partial(place_counts, centroids=materialize(shape_centroids(zones))),
    )
