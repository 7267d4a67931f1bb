"""Jobs that fit dispatch zones to each era's zone-level demand."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.functions.nesting import ordered_list
from zonelab.operators.clustering.fits import (
    filter_best_fits,
    center_positions,
    explode_centers,
    mark_best,
)
from zonelab.operators.clustering.kmeans import refine_weighted, weighted_kmeans
from zonelab.operators.clustering.membership import center_loads
from zonelab.operators.dispersion import borough_audit, with_scopes
from zonelab.operators.era_comparison import (
    LAYOUT_KEYS,
    contrast_eras,
    measure_periods,
    roll_up,
    summarize_eras,
)
from zonelab.operators.feeds import delivery_counts
from zonelab.operators.gain import weighted_gain
from zonelab.plans.era_reports import filter_city_scope, read_scoped_demand
from zonelab.plans.era_tables import (
    export_era_table,
    publish_era_tables,
    read_era_demand,
)
from zonelab.plans.loading import load_feed_tables
from zonelab.runtime import materialize, resolve_output_folder, run_concurrently
from zonelab.sources.documents import write_report
from zonelab.sources.inputs import read_era_layouts, read_input
from zonelab.sources.publications import (
    write_era_layouts,
    write_era_metrics,
    write_era_summary,
    write_map_layers,
)
from zonelab.vocabulary import POINT_ERA, SWEEP_ZONE_COUNTS, ZONE_COUNT

BY_ERA_AND_PERIOD = ("era", "period")


@dataclass(frozen=True)
class EraStudy:
    """Results of an era study.

    ``centers`` holds the fitted centers and their loads, ``periods`` the per-period metrics, and
    ``metrics`` the aggregates per scope and era.
    """

    centers: DataFrame
    periods: DataFrame
    metrics: DataFrame

    def period_report(self) -> DataFrame:
        """Return one row per scope, era and period with its dispersion, layout and gain."""
        center_expr = (
            "struct(centroid_lat AS lat, centroid_lon AS lon, trip_count AS trips)"
        )
        layouts = self.centers.groupBy(*LAYOUT_KEYS).agg(
            F.expr("count(*) AS k"),
            F.expr(f"{ordered_list(center_expr, 'cluster_id')} AS centers"),
        )
        return self.periods.join(layouts, list(LAYOUT_KEYS)).select(
            *LAYOUT_KEYS,
            *("trips", "manhattan_share", "entropy", "mean_radius_km"),
            *("k", "centers", "adaptive_km", "static_km", "gain_pct"),
        )

    def era_report(self) -> DataFrame:
        """Return one row per era with its summary metrics and all of its fitted centers."""
        center_expr = (
            "struct(study_scope, period, centroid_lat AS lat, centroid_lon AS lon)"
        )
        layouts = self.centers.groupBy("era").agg(
            F.expr(f"{ordered_list(center_expr)} AS centers")
        )
        return summarize_eras(self.metrics).join(layouts, "era")


def run_era_study(demand: DataFrame, folder: str, k: int = ZONE_COUNT) -> EraStudy:
    """Fit and evaluate a layout for each scope, era and period, and publish the results."""
    points = materialize(with_scopes(demand))
    fits = materialize(
        filter_best_fits(weighted_kmeans(points, LAYOUT_KEYS, [k]), LAYOUT_KEYS)
    )
    fitted_centers = explode_centers(fits, *LAYOUT_KEYS)

    def publish_layouts() -> DataFrame:
        centers = materialize(center_loads(points, fitted_centers, LAYOUT_KEYS))
        write_era_layouts(filter_city_scope(centers), folder)
        write_map_layers(filter_city_scope(points), filter_city_scope(centers), folder)
        return centers

    def publish_metrics() -> tuple[DataFrame, DataFrame]:
        period_metrics = materialize(measure_periods(points, fitted_centers))
        metrics = materialize(roll_up(period_metrics, fitted_centers))
        write_era_metrics(metrics, period_metrics, folder)
        return period_metrics, metrics

    centers, metric_dfs = run_concurrently(
        demand.sparkSession, publish_layouts, publish_metrics
    )
    return EraStudy(centers, *metric_dfs)


def era_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = ZONE_COUNT,
) -> DataFrame:
    """Fit ``k`` demand-weighted zones per scope, era and period; publish dispersion and gain."""
    folder = resolve_output_folder(spark, output_dir)
    return run_era_study(read_era_demand(spark, data_dir), folder, k).period_report()


def era_comparison_run(
    spark: SparkSession,
    data_dir: str,
    deliveries_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the five-era comparison end to end, from delivered files to the summary.

    Every stage overwrites its outputs, so reruns are idempotent, even after an interruption.
    """
    folder = resolve_output_folder(spark, output_dir)
    feed_tables = load_feed_tables(spark, deliveries_dir, folder)
    eras = {
        POINT_ERA: read_input(spark, data_dir, "raw_trips"),
        "green_2015": read_input(spark, data_dir, "green_2015"),
        **feed_tables,
    }
    demand, _ = run_concurrently(
        spark,
        lambda: publish_era_tables(
            eras, read_input(spark, data_dir, "taxi_zones"), folder
        ),
        lambda: write_report(delivery_counts(feed_tables), folder, "row_counts.json"),
    )
    study, _ = run_concurrently(
        spark,
        lambda: run_era_study(
            export_era_table(demand, folder).drop("record_no"), folder
        ),
        lambda: write_report(borough_audit(demand), folder, "borough_share.json"),
    )
    write_era_summary(
        summarize_eras(study.metrics), contrast_eras(study.metrics), folder
    )
    return study.era_report()


def refine_zone_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each proposed layout on its era's demand with warm-started weighted k-means."""
    points = materialize(read_scoped_demand(spark, data_dir))
    fits = refine_weighted(points, read_era_layouts(spark, data_dir), LAYOUT_KEYS)
    return explode_centers(fits, *LAYOUT_KEYS).withColumn(
        "inertia", F.round("inertia", 6)
    )


def weighted_kmeans_restarts(
    spark: SparkSession, data_dir: str, starts: str = "k-means++"
) -> DataFrame:
    """Return all six k-means restarts per era and period, with the best one flagged.

    This shows how sensitive the layouts are to random initialization. ``starts`` selects the
    initialization method: 'k-means++' or 'k-means||'.
    """
    demand = materialize(read_era_demand(spark, data_dir))
    fits = weighted_kmeans(demand, BY_ERA_AND_PERIOD, starts=starts)
    return mark_best(fits, BY_ERA_AND_PERIOD).select(
        *BY_ERA_AND_PERIOD,
        "restart_no",
        F.size("centers").cast("bigint").alias("k"),
        "starts",
        center_positions().alias("centers"),
        "inertia",
        "is_best",
    )


def gain_by_zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the gain's sensitivity to the zone count by refitting with 10 to 25 zones."""
    points = materialize(read_era_demand(spark, data_dir))
    restarts = weighted_kmeans(points, BY_ERA_AND_PERIOD, SWEEP_ZONE_COUNTS)
    fits = materialize(filter_best_fits(restarts, BY_ERA_AND_PERIOD))

    keys = [*BY_ERA_AND_PERIOD, "k"]
    points_per_k = points.withColumn("k", F.explode(F.lit(list(SWEEP_ZONE_COUNTS))))
    gain = weighted_gain(points_per_k, explode_centers(fits, *keys), ["era", "k"])
    return fits.join(gain, keys).select(
        *keys,
        "trips",
        center_positions().alias("centers"),
        "adaptive_km",
        "static_km",
        "gain_pct",
    )
