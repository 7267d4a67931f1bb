"""Jobs that cluster each period's pickups, or evaluate existing clusters, in standardized space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.operators.clustering.fits import center_positions, explode_centers
from zonelab.operators.clustering.kmeans import refine_standardized, standardized_kmeans
from zonelab.operators.clustering.membership import (
    assign_clusters,
    standardized_index,
    summarize_clusters,
)
from zonelab.operators.clustering.quality import layout_quality
from zonelab.operators.clustering.scaling import Scaling, measure_scaling
from zonelab.operators.gain import dispatch_gain
from zonelab.operators.sampling import seeded_sample
from zonelab.operators.trips import pickup_points
from zonelab.plans.trips import read_trips
from zonelab.runtime import materialize, resolve_output_folder, run_concurrently
from zonelab.sources.inputs import read_trip_layouts
from zonelab.sources.tables import replace_partitions

BY_PERIOD = ("time_period",)
STATS_FOLDER = "cluster_stats"
SAMPLE_FOLDER = "labeled_sample"

# Trip columns read for clustering and retained in the labeled sample.
CLUSTERED_COLUMNS = (
    "pickup_lat",
    "pickup_lon",
    "pickup_hour",
    "pickup_dow",
    "trip_distance",
    "fare_amount",
    "time_period",
)

LAST_TRAINING_MONTH = 6


def publish_clusters(
    trips: DataFrame, centers: DataFrame, scaling: Scaling, folder: str
) -> DataFrame:
    """Assign trips to their nearest center, and write cluster statistics and a 5% sample.

    Only the period partitions covered by ``scaling`` are overwritten. Returns the statistics.
    """
    periods: Sequence[str] = [period for (period,) in scaling.planes]
    index, trips = standardized_index(centers, scaling), trips.select(
        *CLUSTERED_COLUMNS
    )

    def write_stats() -> DataFrame:
        stats = materialize(summarize_clusters(assign_clusters(trips, index)))
        replace_partitions(stats, f"{folder}/{STATS_FOLDER}", "time_period", periods)
        return stats

    def write_sample() -> None:
        sample = assign_clusters(seeded_sample(trips), index)
        replace_partitions(sample, f"{folder}/{SAMPLE_FOLDER}", "time_period", periods)

    stats, _ = run_concurrently(trips.sparkSession, write_stats, write_sample)
    return stats


def standardize_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clustering features by scaling pickups to zero mean and unit variance per period."""
    points = pickup_points(read_trips(spark, data_dir))
    features = measure_scaling(points, BY_PERIOD).standardize(points)
    return features.withColumnsRenamed({"lat": "pickup_lat", "lon": "pickup_lon"})


def cluster_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the trip count and mean distance, fare and position for each input center."""
    trips = read_trips(spark, data_dir)
    scaling = measure_scaling(pickup_points(trips), BY_PERIOD)
    folder = resolve_output_folder(spark, output_dir)
    return publish_clusters(trips, read_trip_layouts(spark, data_dir), scaling, folder)


def layout_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each input layout over all pickups in its period."""
    points = pickup_points(read_trips(spark, data_dir))
    scaling = measure_scaling(points, BY_PERIOD)
    return layout_quality(points, read_trip_layouts(spark, data_dir), scaling).drop("k")


def refine_trip_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each period's initial centers with up to 30 k-means iterations over all its trips."""
    points = pickup_points(read_trips(spark, data_dir))
    scaling = measure_scaling(points, BY_PERIOD)
    fits = refine_standardized(points, read_trip_layouts(spark, data_dir), scaling)
    return explode_centers(fits, *BY_PERIOD).drop("inertia")


def holdout_zoning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the gain on a holdout set: fit zones on January to June, and score on the rest."""
    trips = read_trips(spark, data_dir)
    is_training = F.col("pickup_month") <= LAST_TRAINING_MONTH
    points = pickup_points(trips.where(is_training))
    scaling = measure_scaling(points, BY_PERIOD)
    fits = standardized_kmeans(points, scaling).withColumn(
        "centers", F.filter("centers", lambda center: center.trip_count > 0)
    )
    gain = dispatch_gain(trips.where(~is_training), explode_centers(fits, *BY_PERIOD))
    return (
        scaling.attach(fits)
        .withColumnRenamed("n", "train_trips")
        .join(gain, "time_period", "left")
        .select(
            "time_period",
            "train_trips",
            F.coalesce("n", F.lit(0)).alias("test_trips"),
            center_positions().alias("centers"),
            "adaptive_km",
            "static_km",
            "reduction_pct",
        )
    )
