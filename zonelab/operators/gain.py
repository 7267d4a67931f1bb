"""Distance reduction of per-period dispatch zones compared with a static all-day layout.

``adaptive_km`` is the distance from a pickup to the nearest center in its own period's layout, and
``static_km`` to the nearest in the baseline period's. Layouts are fitted on squared distance but
scored on mean distance, so the reduction can be negative. It is never clamped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelab.functions.geo import haversine_km
from zonelab.functions.labels import label_position
from zonelab.operators.nearest import CenterIndex
from zonelab.operators.nearest_grid import GridIndex
from zonelab.operators.sampling import SAMPLE_FRACTION, random_per_row
from zonelab.operators.zones import ZoneIndex, with_centers
from zonelab.runtime import materialize_with_metrics
from zonelab.vocabulary import BASELINE_PERIOD, PEAKS_FIRST, PERIODS, SEED

GAIN_FIGURES = ("n", "adaptive_km", "static_km", "reduction_pct")

_PICKUP = ("pickup_lat", "pickup_lon")

# A mean below one millimeter is floating-point error from centers that coincide with their points.
NEGLIGIBLE_KM = 1e-6


def reduction_pct() -> Column:
    """Return the percent reduction from ``static_km`` to ``adaptive_km``; 0 for a zero baseline."""
    return F.expr("""CASE
        WHEN static_km != 0 THEN 100 * (static_km - adaptive_km) / static_km
        WHEN static_km = 0 AND adaptive_km IS NOT NULL THEN 0D END""")


def with_dispatch_distances(
    trips: DataFrame,
    centers: DataFrame,
    baseline: str = BASELINE_PERIOD,
    *,
    ids: bool = False,
    search: type[CenterIndex | GridIndex] = CenterIndex,
) -> DataFrame:
    """Add ``adaptive_km`` and ``static_km`` to each trip, and both center ids if ``ids`` is set."""
    index = search(centers, ["time_period"])
    for zoning, layout in (("adaptive", {}), ("static", {"time_period": baseline})):
        output_cols = {
            "cluster_id": f"{zoning}_id" if ids else None,
            "distance": f"{zoning}_km",
        }
        trips = index.attach(trips, *_PICKUP, **output_cols, **layout)
    return trips


def dispatch_gain(
    trips: DataFrame,
    centers: DataFrame,
    by: Sequence[str] = ("time_period",),
    baseline: str = BASELINE_PERIOD,
    search: type[CenterIndex | GridIndex] = CenterIndex,
) -> DataFrame:
    """Compute count ``n``, mean distances and ``reduction_pct`` per group (batch or streaming)."""
    distances = with_dispatch_distances(trips, centers, baseline, search=search)
    return _mean_gain(distances, by, "count(*) AS n")


def estimate_dispatch_gain(
    trips: DataFrame,
    centers: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the gain per period from ``sample_n`` sampled trips, with the exact count ``n``.

    Unsampled trips get null coordinates, so a single scan counts them but skips their search.
    """
    masked = trips.withColumn(
        "drawn", random_per_row(trips, seed) < fraction
    ).selectExpr(
        "time_period",
        "drawn",
        *(f"if(drawn, {axis}, NULL) AS {axis}" for axis in _PICKUP),
    )
    count_exprs = ("count(*) AS n", "count_if(drawn) AS sample_n")
    return _mean_gain(
        with_dispatch_distances(masked, centers), ["time_period"], *count_exprs
    )


def _mean_gain(distances: DataFrame, by: Sequence[str], *count_exprs: str) -> DataFrame:
    agg_exprs = (
        *count_exprs,
        "avg(adaptive_km) AS adaptive_km",
        "avg(static_km) AS static_km",
    )
    means = distances.groupBy(*by).agg(*map(F.expr, agg_exprs))
    return means.withColumn("reduction_pct", reduction_pct())


def with_report_summary(gain: DataFrame) -> DataFrame:
    """Add each period's report sort order and the mean reduction excluding ``static_baseline``."""
    non_baseline = gain.where(F.col("time_period") != F.col("static_baseline"))
    return gain.withColumns(
        {
            "period_order": F.expr(label_position("time_period", PEAKS_FIRST)),
            "headline_pct": non_baseline.agg(F.avg("reduction_pct")).scalar(),
        }
    )


def weighted_gain(
    points: DataFrame,
    centers: DataFrame,
    keys: Sequence[str],
    baseline: str = BASELINE_PERIOD,
) -> DataFrame:
    """Compute trip-weighted distances and ``gain_pct`` of zone demand per ``keys`` and period."""
    index = CenterIndex(centers, [*keys, "period"])
    with_adaptive = index.attach(points, distance="adaptive_km")
    distances = index.attach(with_adaptive, distance="static_km", period=baseline)

    def weighted_mean(distance_col: str) -> Column:
        mean = f"sum(trips * {distance_col}) / sum(trips)"
        return F.expr(f"if({mean} < {NEGLIGIBLE_KM}D, 0D, {mean}) AS {distance_col}")

    return (
        distances.groupBy(*keys, "period")
        .agg(
            F.expr("sum(trips) AS trips"),
            weighted_mean("adaptive_km"),
            weighted_mean("static_km"),
        )
        .withColumn("gain_pct", reduction_pct())
    )


def compare_baselines(trips: DataFrame, centers: DataFrame) -> DataFrame:
    """Score each period's trips against every period's layout, and flag the best all-day layout.

    A single scan computes one column per layout. The columns are unpivoted only after aggregation.
    """
    index = CenterIndex(centers, ["time_period"])
    for period in PERIODS:
        trips = index.attach(trips, *_PICKUP, distance=period, time_period=period)
    window = "OVER (PARTITION BY layout_period)"
    scores, best = materialize_with_metrics(
        trips.groupBy("time_period")
        .agg(
            F.expr("count(*) AS n"),
            *(F.expr(f"avg({period}) AS {period}") for period in PERIODS),
        )
        .unpivot(["time_period", "n"], list(PERIODS), "layout_period", "mean_km")
        .where("mean_km IS NOT NULL")
        .selectExpr("time_period", "layout_period", "n", "mean_km")
        .selectExpr("*", f"sum(n * mean_km) {window} / sum(n) {window} AS all_day_km"),
        layout="min(struct(all_day_km, layout_period)).layout_period",
    )
    return scores.withColumn("is_best", F.col("layout_period") == best["layout"])


def gain_by_zone(trips: DataFrame, zones: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute the gain per zone id and period from exact pickup coordinates."""
    zoned_trips = ZoneIndex(zones, distinct=True).join(trips, *_PICKUP)
    return dispatch_gain(zoned_trips, centers, by=("zone_id", "time_period"))


def snap_error(trips: DataFrame, zones: DataFrame, centers: DataFrame) -> DataFrame:
    """Average the distance from pickup to zone centroid, and from each to a center, per period."""
    matches = ZoneIndex(with_centers(zones), carry=("lat", "lon")).join(trips, *_PICKUP)
    index = CenterIndex(centers, ["time_period"])
    distances = index.attach(
        index.attach(matches, *_PICKUP, distance="point_km"), distance="snapped_km"
    )
    return distances.groupBy("time_period").agg(
        F.expr("count(*) AS n"),
        F.expr(f"avg({haversine_km(*_PICKUP, 'lat', 'lon')}) AS snap_km"),
        F.expr("avg(point_km) AS point_km"),
        F.expr("avg(snapped_km) AS snapped_km"),
    )
