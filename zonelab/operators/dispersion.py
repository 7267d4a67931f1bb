"""Spatial distribution of zone-level demand: location, dispersion and change over time.

``points`` are rows of the era table: a zone's position, weighted by ``trips``. Each era and period
has at most one point per zone shape, regardless of trip count, so window partitions stay small.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.functions.geo import haversine_km
from zonelab.functions.labels import label_array, quoted, record_array
from zonelab.vocabulary import (
    CENTRAL_BOROUGH,
    CENTRAL_SCOPE,
    CITY_SCOPE,
    ERA_CONTRASTS,
    PERIODS,
    Contrast,
)

# Keeps the logarithm in the entropy finite as shares approach zero.
ENTROPY_FLOOR = 1e-12


def _borough_share(borough: str) -> str:
    return f"sum(if(borough = {quoted(borough)}, trips, 0)) / sum(trips)"


def _group_sum(expr: str, keys: Sequence[str]) -> str:
    return f"sum({expr}) OVER (PARTITION BY {', '.join(keys)})"


def with_scopes(points: DataFrame, borough: str = CENTRAL_BOROUGH) -> DataFrame:
    """Explode points by ``study_scope``: city-wide for all, plus central for the given borough."""
    both_scopes = label_array([CITY_SCOPE, CENTRAL_SCOPE])
    city_only = label_array([CITY_SCOPE])
    scopes = f"if(borough = {quoted(borough)}, {both_scopes}, {city_only})"
    return points.selectExpr(f"explode({scopes}) AS study_scope", "*")


def borough_audit(points: DataFrame, borough: str = CENTRAL_BOROUGH) -> DataFrame:
    """Compute the borough's percentage of pickups, total trips and distinct zone count per era."""
    return points.groupBy("era").agg(
        F.expr(f"round(100 * {_borough_share(borough)}, 1) AS manhattan_pct"),
        F.expr("sum(trips) AS trips"),
        F.expr("count(DISTINCT zone_id) AS zones"),
    )


def dispersion(
    points: DataFrame, keys: Sequence[str], borough: str = CENTRAL_BOROUGH
) -> DataFrame:
    """Compute the borough's share, normalized entropy, center of mass and mean radius per group."""
    total = _group_sum("trips", keys)
    weighted_points = points.selectExpr(
        "*",
        f"trips / {total} AS share",
        f"{_group_sum('trips * lat', keys)} / {total} AS center_lat",
        f"{_group_sum('trips * lon', keys)} / {total} AS center_lon",
    )
    entropy = f"-sum(share * ln(share + {ENTROPY_FLOOR}D)) / ln(count(*))"
    radius = haversine_km("lat", "lon", "center_lat", "center_lon")
    return weighted_points.groupBy(*keys).agg(
        F.expr("count(*) AS points"),
        F.expr("sum(trips) AS trips"),
        F.expr(f"{_borough_share(borough)} AS manhattan_share"),
        F.expr(f"if(count(*) > 1, {entropy}, 0D) AS entropy"),
        F.expr("max(center_lat) AS center_lat"),
        F.expr("max(center_lon) AS center_lon"),
        F.expr(f"sum(share * {radius}) AS mean_radius_km"),
    )


def position_totals(points: DataFrame) -> DataFrame:
    """Sum all-day trips per era and position, with a marker size relative to the era's maximum."""
    return (
        points.groupBy("era", "lat", "lon")
        .agg(F.expr("sum(trips) AS trips"))
        .selectExpr(
            "*", "sqrt(trips / max(trips) OVER (PARTITION BY era)) AS relative_size"
        )
    )


def volatility(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the redistributed share of demand and its center shift per group and period pair."""
    pairs = record_array(
        {"period_a": a, "period_b": b} for a, b in combinations(PERIODS, 2)
    )
    pair_keys = [*keys, "period_a", "period_b"]
    paired_points = (
        points.selectExpr(
            "*", f"trips / {_group_sum('trips', [*keys, 'period'])} AS share"
        )
        .selectExpr("*", f"inline({pairs})")
        .where("period IN (period_a, period_b)")
    )
    # Sums are null for a period without points, so the final filter drops its pairs.
    center_exprs = {
        f"{axis}_{side}": f"sum(if(period = period_{side}, share * {axis}, NULL))"
        for side in "ab"
        for axis in ("lat", "lon")
    }
    by_zone = paired_points.groupBy(*pair_keys, "zone_id").agg(
        F.expr("sum(if(period = period_a, share, -share)) AS change"),
        *(F.expr(f"{expr} AS {name}") for name, expr in center_exprs.items()),
    )
    shifts = by_zone.groupBy(*pair_keys).agg(
        F.expr("least(sum(abs(change)) / 2, 1D) AS moved_share"),
        F.expr(
            f"{haversine_km(*(f'sum({name})' for name in center_exprs))} AS center_shift_km"
        ),
    )
    return shifts.where("center_shift_km IS NOT NULL")


def share_shift(
    points: DataFrame, contrasts: Sequence[Contrast] = ERA_CONTRASTS
) -> DataFrame:
    """Compute the change in pickup share per zone id, for contrasts where both eras have trips."""
    sides = ("from", "to")
    share_exprs = (
        f"try_divide({side}_trips, {_group_sum(f'{side}_trips', ['contrast'])}) AS {side}_share"
        for side in sides
    )
    return (
        points.selectExpr(
            "*", f"inline({record_array(map(Contrast._asdict, contrasts))})"
        )
        .where("era IN (from_era, to_era)")
        .groupBy("contrast", "zone_id")
        .agg(
            *(
                F.expr(f"sum(if(era = {side}_era, trips, 0)) AS {side}_trips")
                for side in sides
            )
        )
        .selectExpr("*", *share_exprs)
        .selectExpr("*", "to_share - from_share AS share_change")
        .where("share_change IS NOT NULL")
    )
