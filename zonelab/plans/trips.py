"""Jobs that clean, publish and sample the point-level trip feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonelab.operators.sampling import capped_sample, seeded_sample
from zonelab.operators.trips import (
    clean_trips,
    cleaning_outcomes,
    label_trips,
    pickup_points,
    filter_valid_trips,
    rejected_trips,
    with_calendar,
    with_period,
)
from zonelab.runtime import resolve_output_folder
from zonelab.sources.inputs import DataDirWithOutputs, read_input, read_trip_layouts
from zonelab.sources.schemas import LABELED_TRIPS_SCHEMA
from zonelab.sources.tables import save_folder, save_table
from zonelab.sources.versions import resolve_current_path

PREVIEW_ROWS = 200_000
SCATTER_FRACTION, SCATTER_CAP = 0.001, 100_000
BACKDROP_FRACTION, BACKDROP_CAP = 0.0005, 8_000


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned, labeled trips for a data directory. Most jobs use these as input."""
    if isinstance(data_dir, DataDirWithOutputs):
        return read_labeled_trips(spark, f"{data_dir.output_dir}/trips_with_period")
    return label_trips(read_input(spark, data_dir, "raw_trips"))


def read_labeled_trips(spark: SparkSession, trips_dir: str) -> DataFrame:
    """Read a Parquet dataset of labeled trips, as published by ``trips_with_period``."""
    trips = spark.read.schema(LABELED_TRIPS_SCHEMA).parquet(
        resolve_current_path(spark, trips_dir)
    )
    return trips.select(StructType.fromDDL(LABELED_TRIPS_SCHEMA).names)


def trips_with_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ``cleaned_trips`` table and the labeled trips dataset; return the labeled trips.

    The dataset is partitioned by period, so single-period queries benefit from partition pruning.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw = read_input(spark, data_dir, "raw_trips")
    cleaned = save_table(clean_trips(raw), folder, "cleaned_trips")
    return save_folder(
        with_period(cleaned), f"{folder}/trips_with_period", "time_period"
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rejected rows by delivery and reason, and write those rows to ``quarantine``."""
    raw = read_input(spark, data_dir, "raw_trips")
    rejected = save_folder(
        rejected_trips(raw), f"{resolve_output_folder(spark, output_dir)}/quarantine"
    )
    return cleaning_outcomes(raw, rejected)


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview up to 200,000 cleaned trips. These are the first rows read, not a random sample."""
    trips = with_calendar(filter_valid_trips(read_input(spark, data_dir, "raw_trips")))
    return trips.drop("file_month", "pickup_month").limit(PREVIEW_ROWS)


def sample_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 5% sample of the labeled trips."""
    return seeded_sample(read_trips(spark, data_dir)).select(
        "pickup_datetime",
        "pickup_lat",
        "pickup_lon",
        "trip_distance",
        "fare_amount",
        "time_period",
    )


def sample_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 0.1% of pickups, capped at 100,000 rows, for the overview scatter plot."""
    pickups = read_trips(spark, data_dir).select(
        "pickup_lat", "pickup_lon", "time_period"
    )
    return capped_sample(pickups, SCATTER_FRACTION, SCATTER_CAP)


def cluster_backdrop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two zone map layers: each period's centers, and a small sample of its pickups."""
    centers = read_trip_layouts(spark, data_dir).selectExpr(
        "time_period",
        "'center' AS layer",
        "cluster_id",
        "centroid_lat lat",
        "centroid_lon lon",
    )
    pickups = pickup_points(read_trips(spark, data_dir))
    sample = capped_sample(
        pickups, BACKDROP_FRACTION, BACKDROP_CAP, per=["time_period"]
    )
    pickup_layer = sample.withColumn("layer", F.lit("pickup"))
    return centers.unionByName(pickup_layer, allowMissingColumns=True)
