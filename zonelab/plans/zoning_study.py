"""The main study: fit zones for each period, and measure the reduction in dispatch distance."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.operators.clustering.fits import explode_centers
from zonelab.operators.clustering.kmeans import standardized_kmeans
from zonelab.operators.clustering.points import Group
from zonelab.operators.clustering.quality import sweep_zone_counts
from zonelab.operators.clustering.scaling import Scaling, measure_scaling
from zonelab.operators.drift import drift_report, pack_sites
from zonelab.operators.gain import dispatch_gain
from zonelab.operators.saved_layouts import (
    REUSE,
    explode_centroids,
    parse_layouts,
    reuse_status,
)
from zonelab.operators.trips import pickup_points
from zonelab.plans.trip_clusters import BY_PERIOD, STATS_FOLDER, publish_clusters
from zonelab.plans.trips import read_labeled_trips
from zonelab.runtime import materialize, resolve_output_folder
from zonelab.sources.publications import (
    read_period_layouts,
    write_period_layouts,
    write_routing_summary,
    write_sweep_summary,
)
from zonelab.sources.tables import read_if_present, replace_partitions
from zonelab.vocabulary import BASELINE_PERIOD, PERIODS, ZONE_COUNT

SWEEP_FOLDER = "sweep"

_STATS_SCHEMA = (
    "time_period string, cluster_id bigint, avg_distance double, avg_fare double"
)
_SWEEP_SCHEMA = """
    time_period string, k bigint, n bigint, centers array<struct<lat double, lon double>>,
    wssse double, silhouette double, is_best boolean"""


@dataclass(frozen=True)
class ZoningStudy:
    """Result of a run: the published ``centers``, and the ``gain`` of each period with trips."""

    folder: str
    centers: DataFrame
    gain: DataFrame
    reused_periods: Sequence[str]

    def center_report(self) -> DataFrame:
        """Return each center with its status (reused or fitted) and its period's gain."""
        is_reused = F.col("time_period").isin(list(self.reused_periods))
        status = F.when(is_reused, "reused").otherwise("fitted").alias("status")
        return self.centers.select(
            "time_period", "cluster_id", status, "centroid_lat", "centroid_lon"
        ).join(self.gain, "time_period")

    def cluster_report(self) -> DataFrame:
        """Return each cluster's size, mean distance, mean fare, centroid and its period's gain."""
        stats = read_if_present(
            self.gain.sparkSession, self.folder, STATS_FOLDER, _STATS_SCHEMA
        )
        join_keys = ["time_period", "cluster_id"]
        clusters = self.centers.join(stats, join_keys, "left").select(
            *join_keys,
            "trip_count",
            "avg_distance",
            "avg_fare",
            "centroid_lat",
            "centroid_lon",
        )
        return clusters.join(self.gain, "time_period")

    def drift_report(self) -> DataFrame:
        """Report the center drift for each pair of periods, and which pair drifts most."""
        centers = self.centers.selectExpr("*", "time_period AS period", "0 AS study")
        return drift_report(pack_sites(centers, ["study"]), ["study"]).drop("study")

    def sweep_report(self) -> DataFrame:
        """Return the scores of each candidate k, for periods swept in this or an earlier run."""
        sweep = read_if_present(
            self.gain.sparkSession, self.folder, SWEEP_FOLDER, _SWEEP_SCHEMA
        )
        return sweep.join(self.gain, "time_period", "left_semi")


def run_zoning_study(
    spark: SparkSession,
    trips_dir: str,
    output_dir: str,
    k: int | None = ZONE_COUNT,
    *,
    reuse: bool = True,
) -> ZoningStudy:
    """Run the study on a Parquet dataset of labeled trips, or resume an interrupted run.

    Gains are only comparable when all periods have the same ``k``. If ``k`` is ``None``, each
    period uses the zone count with the best silhouette score instead.

    A period's centroid document is written last and serves as its completion marker. If its ``k``
    matches, or ``k`` is ``None``, it is reused and the period's files are left untouched.
    With ``reuse=False``, results saved by earlier runs are ignored.
    """
    trips = read_labeled_trips(spark, trips_dir)
    saved = parse_layouts(read_period_layouts(spark, output_dir)).where(
        reuse_status(k) == REUSE
    )
    reused = (
        [row.time_period for row in saved.select("time_period").collect()]
        if reuse
        else []
    )
    pending = [period for period in PERIODS if period not in reused]
    fitted = _fit_and_publish(
        trips.where(F.col("time_period").isin(pending)), output_dir, k
    )

    is_current = F.col("time_period").isin(reused + fitted)
    current_layouts = read_period_layouts(spark, output_dir).where(is_current)
    published = explode_centroids(parse_layouts(current_layouts), BY_PERIOD)
    centers = materialize(
        published.dropna(subset=["cluster_id", "centroid_lat", "centroid_lon"])
    )
    study = ZoningStudy(
        output_dir, centers, materialize(dispatch_gain(trips, centers)), reused
    )
    write_routing_summary(study.gain, output_dir, BASELINE_PERIOD)
    if k is None:
        selected_k = centers.select("time_period", "k").distinct()
        write_sweep_summary(study.sweep_report(), selected_k, output_dir)
    return study


def _fit_and_publish(trips: DataFrame, folder: str, k: int | None) -> list[str]:
    """Fit and publish zones for the periods that have trips, and return the period names."""
    points = pickup_points(trips)
    scaling = measure_scaling(points, BY_PERIOD)
    if not scaling.planes:
        return []
    zone_counts = _sweep(points, scaling, folder) if k is None else [k]
    fits = standardized_kmeans(points, scaling, zone_counts)
    stats = publish_clusters(trips, explode_centers(fits, *BY_PERIOD), scaling, folder)
    write_period_layouts(
        stats.join(fits.select("time_period", "k"), "time_period"), folder
    )
    return [period for (period,) in scaling.planes]


def _sweep(
    points: DataFrame, scaling: Scaling, folder: str
) -> Mapping[Group, Sequence[int]]:
    """Evaluate each candidate zone count, write the scores, and return the best k per period."""
    sweep = materialize(sweep_zone_counts(points, scaling))
    best_k_by_period = dict(sweep.where("is_best").select("time_period", "k").collect())
    replace_partitions(
        sweep, f"{folder}/{SWEEP_FOLDER}", "time_period", best_k_by_period
    )
    return {(period,): [k] for period, k in best_k_by_period.items()}


def temporal_zoning(
    spark: SparkSession,
    trips_dir: str,
    output_dir: str | None = None,
    k: int = ZONE_COUNT,
) -> DataFrame:
    """Fit and publish ``k`` zones per period, and measure their gain over the morning baseline.

    ``trips_dir`` is a directory of labeled trips, as published by ``trips_with_period``.
    """
    return run_zoning_study(
        spark, trips_dir, resolve_output_folder(spark, output_dir), k
    ).cluster_report()


def temporal_zoning_sweep(
    spark: SparkSession, trips_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate 10, 15, 20 and 25 zones per period, and publish the best by silhouette score."""
    return run_zoning_study(
        spark, trips_dir, resolve_output_folder(spark, output_dir), None
    ).sweep_report()


def temporal_zoning_drift(
    spark: SparkSession,
    trips_dir: str,
    output_dir: str | None = None,
    k: int = ZONE_COUNT,
) -> DataFrame:
    """Report the drift of the study's zones between periods. Completed periods are not refitted."""
    return run_zoning_study(
        spark, trips_dir, resolve_output_folder(spark, output_dir), k
    ).drift_report()
