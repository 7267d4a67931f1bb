"""Era-level rollups of per-period metrics, and comparisons between eras."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.functions.labels import record_array
from zonelab.operators.dispersion import dispersion
from zonelab.operators.drift import mean_drift, pack_sites, period_drift
from zonelab.operators.gain import weighted_gain
from zonelab.vocabulary import (
    CENTRAL_SCOPE,
    CITY_SCOPE,
    ERA_CONTRASTS,
    SCOPE_CONTRAST,
    Contrast,
)

ERA_KEYS = ("study_scope", "era")
LAYOUT_KEYS = (*ERA_KEYS, "period")
ERA_FIGURES = (
    "trips",
    "manhattan_share",
    "mean_radius_km",
    "avg_drift_km",
    "avg_gain_pct",
)


def measure_periods(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute dispersion and gain per scope, era and period.

    Both distances and the gain are null unless the period and the baseline each have a layout.
    """
    gain = weighted_gain(points, centers, ERA_KEYS).where("gain_pct IS NOT NULL")
    return dispersion(points, LAYOUT_KEYS).join(
        gain.drop("trips"), list(LAYOUT_KEYS), "left"
    )


def layout_drift(centers: DataFrame) -> DataFrame:
    """Compute the drift between period layouts for each scope and era."""
    return period_drift(pack_sites(centers, ERA_KEYS), ERA_KEYS)


def roll_up(period_metrics: DataFrame, centers: DataFrame) -> DataFrame:
    """Aggregate share, radius, drift and gain per scope and era.

    The share is weighted by trips. Radius and gain are unweighted means over the periods, so the
    average gain includes the baseline period's zero gain.
    """
    era_metrics = period_metrics.groupBy(*ERA_KEYS).agg(
        F.expr("sum(trips) AS trips"),
        F.expr("sum(manhattan_share * trips) / sum(trips) AS manhattan_share"),
        F.expr("avg(mean_radius_km) AS mean_radius_km"),
        F.expr("avg(gain_pct) AS avg_gain_pct"),
    )
    drift = mean_drift(layout_drift(centers), ERA_KEYS)
    return era_metrics.join(drift, list(ERA_KEYS), "left").selectExpr(
        *ERA_KEYS, *ERA_FIGURES
    )


def summarize_eras(metrics: DataFrame) -> DataFrame:
    """Return one row per era with its city-wide metrics and its gain in the central borough."""

    def build_scope_agg(scope: str, metric: str) -> str:
        return f"max(if(study_scope = '{scope}', {metric}, NULL))"

    return metrics.groupBy("era").agg(
        *(
            F.expr(f"{build_scope_agg(CITY_SCOPE, metric)} AS {metric}")
            for metric in ERA_FIGURES
        ),
        F.expr(
            f"{build_scope_agg(CENTRAL_SCOPE, 'avg_gain_pct')} AS manhattan_gain_pct"
        ),
    )


def contrast_eras(
    metrics: DataFrame, contrasts: Sequence[Contrast] = (*ERA_CONTRASTS, SCOPE_CONTRAST)
) -> DataFrame:
    """Return gain and radius for both sides of each contrast, omitting those missing a side."""
    filters = {
        side: f"study_scope = {side}_scope AND era = {side}_era"
        for side in ("from", "to")
    }
    agg_exprs = (
        F.expr(f"max(if({filters[side]}, {metric}, NULL)) AS {side}_{name}")
        for name, metric in (
            ("gain_pct", "avg_gain_pct"),
            ("radius_km", "mean_radius_km"),
        )
        for side in filters
    )
    return (
        metrics.selectExpr(
            "*", f"inline({record_array(map(Contrast._asdict, contrasts))})"
        )
        .groupBy("contrast", "from_era", "to_era")
        .agg(
            *agg_exprs,
            F.expr(
                f"bool_or({filters['from']}) AND bool_or({filters['to']}) AS measured"
            ),
        )
        .where("measured")
        .drop("measured")
    )
