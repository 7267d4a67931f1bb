"""Streaming jobs that monitor the dispatch layouts and refit them as demand changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.functions.calendar import week_start
from zonelab.operators.clustering.kmeans import update_centers_incrementally
from zonelab.operators.gain import dispatch_gain
from zonelab.operators.trips import label_trips, pickup_points, filter_has_pickup_time
from zonelab.runtime import resolve_output_folder
from zonelab.sources.files import Folder
from zonelab.sources.inputs import read_trip_layouts, stream_input
from zonelab.sources.merge_table import MergeTable
from zonelab.streaming.demand import FILES_PER_BATCH
from zonelab.streaming.sinks import run_available_now, upsert_stream_aggregates


def stream_dispatch_gain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the weekly dispatch gain of per-period layouts over the morning baseline layout."""
    trips = filter_has_pickup_time(
        label_trips(stream_input(spark, data_dir, "raw_trips", files_per_batch))
    )
    trips_with_week = trips.withColumn(
        "week_start", F.expr(week_start("pickup_datetime"))
    )
    keys = ["week_start", "time_period"]
    gain = dispatch_gain(trips_with_week, read_trip_layouts(spark, data_dir), by=keys)
    return upsert_stream_aggregates(
        gain, keys, resolve_output_folder(spark, output_dir), "live_weekly_gain"
    )


def stream_layout_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each period's cluster centers per monthly delivery, without reprocessing old trips.

    A micro-batch reads all available files, so no delivery is split across batches, and applies
    the months in chronological order. Run this only when every available month is complete.
    Late-arriving trips for a past month fail the run and leave the table unchanged, because the
    centers have already been updated past that point. To include them, rebuild in a new output
    folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    name = "live_layouts"
    initial_centers = read_trip_layouts(spark, data_dir).withColumn(
        "trip_count", F.lit(0).cast("bigint")
    )
    root = Folder(spark, folder)
    table = MergeTable(spark, f"{folder}/{name}", initial_centers.schema)
    table.merge("proposed centers", initial_centers, DataFrame.unionByName)

    def update_centers(centers: DataFrame, pickups: DataFrame) -> DataFrame:
        return update_centers_incrementally(centers, pickups, ["time_period"]).coalesce(
            1
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with root.scratch() as staging_dir:
            path = f"{folder}/{staging_dir}"
            batch_df.write.parquet(path, partitionBy="file_month")
            months = [
                entry.removeprefix("file_month=") for entry in root.entries(staging_dir)
            ]
            latest_month = max(table.deliveries[1:], default="")
            if late_months := [
                m
                for m in months
                if m <= latest_month and table.last_number(m) != batch_id
            ]:
                raise ValueError(
                    f"Trips of {', '.join(late_months)} came after {latest_month} was applied"
                )
            reader = spark.read.schema(batch_df.drop("file_month").schema)
            for month in months:
                table.merge(
                    month,
                    reader.parquet(f"{path}/file_month={month}"),
                    update_centers,
                    batch_id,
                )

    trips = label_trips(stream_input(spark, data_dir, "raw_trips"), "file_month")
    pickups = pickup_points(trips, "file_month")
    run_available_now(
        spark, pickups.writeStream.foreachBatch(process_batch), folder, name
    )
    return table.read()
