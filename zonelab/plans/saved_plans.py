"""Jobs that read the archive of saved zoning plans. Malformed documents never fail a job."""

from pyspark.sql import DataFrame, SparkSession

from zonelab.operators.drift import drift_report
from zonelab.operators.saved_layouts import (
    explode_centroids,
    layout_sites,
    parse_layouts,
    plan_resumption,
    score_plans,
)
from zonelab.plans.era_tables import read_era_demand
from zonelab.sources.inputs import read_input
from zonelab.vocabulary import ZONE_COUNT

BY_PLAN = ("plan_id",)


def _read_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_layouts(read_input(spark, data_dir, "layout_documents"))


def flatten_layout_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the saved centroid documents into one row per center."""
    return explode_centroids(_read_plans(spark, data_dir), [*BY_PLAN, "time_period"])


def pending_layouts(
    spark: SparkSession, data_dir: str, k: int = ZONE_COUNT
) -> DataFrame:
    """Decide for every plan and period whether its saved layout can be reused or must be fitted."""
    return plan_resumption(_read_plans(spark, data_dir), BY_PLAN, k)


def zone_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plan's center drift per period pair, to the meter, and which pair drifts most."""
    return drift_report(layout_sites(_read_plans(spark, data_dir), BY_PLAN), BY_PLAN)


def score_saved_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete plan on every era's demand, to find the shortest dispatch distance."""
    layouts = layout_sites(_read_plans(spark, data_dir), BY_PLAN)
    return score_plans(layouts, read_era_demand(spark, data_dir))
