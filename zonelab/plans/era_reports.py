"""Jobs that summarize each era's zone-level demand and evaluate the proposed layouts on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.operators.clustering.membership import center_loads
from zonelab.operators.dispersion import (
    dispersion,
    position_totals,
    share_shift,
    volatility,
    with_scopes,
)
from zonelab.operators.drift import drift_matrix
from zonelab.operators.era_comparison import (
    ERA_KEYS,
    LAYOUT_KEYS,
    contrast_eras,
    layout_drift,
    measure_periods,
    roll_up,
    summarize_eras,
)
from zonelab.operators.gain import weighted_gain
from zonelab.plans.era_tables import read_era_demand
from zonelab.runtime import materialize, resolve_output_folder
from zonelab.sources.inputs import read_era_layouts
from zonelab.sources.publications import (
    read_map_layers,
    write_era_layouts,
    write_era_metrics,
    write_map_layers,
)
from zonelab.vocabulary import BASELINE_PERIOD, CITY_SCOPE


def read_scoped_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the era table, repeating each row for every study scope it belongs to."""
    return with_scopes(read_era_demand(spark, data_dir))


def filter_city_scope(df: DataFrame) -> DataFrame:
    """Filter to the city-wide scope, which is the one shown on maps."""
    return df.where(F.col("study_scope") == CITY_SCOPE)


def _evaluate_proposed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    points = materialize(read_scoped_demand(spark, data_dir))
    return measure_periods(points, read_era_layouts(spark, data_dir))


def _aggregate_proposal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll_up(
        _evaluate_proposed_layouts(spark, data_dir), read_era_layouts(spark, data_dir)
    )


def demand_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand dispersion: central share, entropy, center of mass and mean radius."""
    return dispersion(read_scoped_demand(spark, data_dir), LAYOUT_KEYS)


def demand_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each era's demand shifts between periods, without fitting any zones."""
    return volatility(read_scoped_demand(spark, data_dir), ERA_KEYS)


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-day pickups per era and zone position, with marker sizes for the demand maps."""
    return position_totals(read_era_demand(spark, data_dir))


def zone_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's change in demand share for the time, mode and trend comparisons."""
    return share_shift(read_era_demand(spark, data_dir))


def cluster_mass(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each proposed center's load and publish the city-wide layouts with their loads."""
    points = read_scoped_demand(spark, data_dir)
    centers = read_era_layouts(spark, data_dir)
    loads = materialize(center_loads(points, centers, LAYOUT_KEYS))
    write_era_layouts(
        filter_city_scope(loads), resolve_output_folder(spark, output_dir)
    )
    return loads


def era_map_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish map layers of zone demand and dispatch centers per era, and read them back."""
    folder = resolve_output_folder(spark, output_dir)
    points = materialize(read_era_demand(spark, data_dir))
    loads = center_loads(
        points, filter_city_scope(read_era_layouts(spark, data_dir)), ["era", "period"]
    )
    write_map_layers(points, loads, folder)
    return read_map_layers(spark, folder)


def weighted_dispatch_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip-weighted distance saved by per-period zones, per scope, era and period."""
    points = read_scoped_demand(spark, data_dir)
    centers = read_era_layouts(spark, data_dir)
    return weighted_gain(points, centers, ERA_KEYS).dropna(subset="gain_pct")


def gain_vs_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand radius and gain per scope, era and period, for correlation analysis."""
    period_metrics = _evaluate_proposed_layouts(spark, data_dir).dropna(
        subset="gain_pct"
    )
    return period_metrics.select(*LAYOUT_KEYS, "mean_radius_km", "gain_pct")


def gain_vs_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each period's gain with its demand shift from the morning baseline.

    Per-period zones should help where demand shifts during the day, not where it is only dispersed.
    """
    points = materialize(read_scoped_demand(spark, data_dir))
    gain = weighted_gain(points, read_era_layouts(spark, data_dir), ERA_KEYS)
    return (
        volatility(points, ERA_KEYS)
        .where(F.col("period_a") == BASELINE_PERIOD)
        .withColumnRenamed("period_b", "period")
        .join(gain.dropna(subset="gain_pct"), list(LAYOUT_KEYS))
        .select(*LAYOUT_KEYS, "moved_share", "center_shift_km", "gain_pct")
    )


def era_drift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 4x4 matrix of center drift between periods for each scope and era."""
    return drift_matrix(layout_drift(read_era_layouts(spark, data_dir)), ERA_KEYS)


def era_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish share, radius, drift and gain per scope and era as one nested document."""
    period_metrics = materialize(_evaluate_proposed_layouts(spark, data_dir))
    metrics = materialize(roll_up(period_metrics, read_era_layouts(spark, data_dir)))
    write_era_metrics(metrics, period_metrics, resolve_output_folder(spark, output_dir))
    return metrics


def era_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the proposed layouts in one row per era: city-wide metrics and central gain."""
    return summarize_eras(_aggregate_proposal_metrics(spark, data_dir))


def era_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gain and radius between selected eras and between the two scopes.

    The comparisons separate the effect of time from the effect of transport mode.
    """
    return contrast_eras(_aggregate_proposal_metrics(spark, data_dir))
