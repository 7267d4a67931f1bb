"""Nearest-center assignment for trips and zones, and per-cluster aggregates."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.functions.geo import CITY_PLANE, Plane
from zonelab.operators.clustering.lloyd import Fit, tally
from zonelab.operators.clustering.points import DistributedPoints
from zonelab.operators.clustering.scaling import Scaling
from zonelab.operators.nearest import CENTER_COLUMNS, CenterIndex, with_plane_scales


def standardized_index(centers: DataFrame, scaling: Scaling) -> CenterIndex:
    """Build a nearest-center index that computes distances on each group's standardized plane."""
    return CenterIndex(scaling.attach(centers), scaling.keys, flat=True)


def assign_clusters(trips: DataFrame, index: CenterIndex) -> DataFrame:
    """Add the ``cluster_id`` of each pickup's nearest center, or null if there is no layout."""
    return index.attach(trips, "pickup_lat", "pickup_lon", cluster_id="cluster_id")


def summarize_clusters(assigned_trips: DataFrame) -> DataFrame:
    """Compute trip count and mean distance, fare and position per period and non-empty cluster."""
    # Filtering on cluster_id would be pushed below the nearest-center search and evaluate it twice.
    return (
        assigned_trips.groupBy("time_period", "cluster_id")
        .agg(
            F.expr("count(cluster_id) AS trip_count"),
            F.expr("avg(trip_distance) AS avg_distance"),
            F.expr("avg(fare_amount) AS avg_fare"),
            F.expr("avg(pickup_lat) AS centroid_lat"),
            F.expr("avg(pickup_lon) AS centroid_lon"),
        )
        .where("trip_count > 0")
    )


def compute_cluster_totals(
    points: DataFrame, keys: Sequence[str], fits: Sequence[Fit]
) -> list[np.ndarray]:
    """Compute each fit's ``tally`` in a single pass, returning zeros if its group has no points."""
    totals = DistributedPoints.of(points, keys, (fit.group for fit in fits)).total(
        tally, fits
    )
    return [
        (
            fit_totals.reshape(4, -1)
            if fit_totals.size
            else np.zeros((4, len(fit.cluster_ids)))
        )
        for fit, fit_totals in zip(fits, totals)
    ]


def center_loads(
    points: DataFrame,
    centers: DataFrame,
    keys: Sequence[str],
    plane: Plane = CITY_PLANE,
) -> DataFrame:
    """Return every center with the number of ``points`` assigned to it and their ``trip_count``."""
    sites = centers.selectExpr(*keys, *CENTER_COLUMNS)
    counts = (
        CenterIndex(with_plane_scales(sites, plane), keys, flat=True)
        .attach(points, cluster_id="cluster_id")
        .groupBy(*keys, "cluster_id")
        .agg(F.expr("count(*) AS points"), F.expr("sum(trips) AS trip_count"))
    )
    return sites.join(counts, [*keys, "cluster_id"], "left").fillna(
        0, ["points", "trip_count"]
    )
