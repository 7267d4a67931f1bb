"""Convert k-means fits to and from DataFrames.

A fits DataFrame has one row per fit: the group keys, the requested ``k``, ``restart_no``, the
initial centers (``starts``), the final ``centers`` in the same order, and the total ``inertia``.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonelab.functions.geo import Plane
from zonelab.operators.clustering.lloyd import Fit
from zonelab.operators.clustering.points import Group, collect_model
from zonelab.operators.nearest import CENTER_COLUMNS
from zonelab.runtime import create_literal_df

PlaneLookup = Callable[[Group], Plane]

_FIT_FIELDS = """
    k bigint, restart_no bigint, starts array<struct<lat double, lon double>>,
    centers array<struct<cluster_id bigint, centroid_lat double, centroid_lon double,
                         trip_count bigint, inertia double>>,
    inertia double"""


def fit_schema(points: DataFrame, keys: Sequence[str]) -> StructType:
    """Return the schema of a fits DataFrame, taking the key fields from ``points``."""
    return StructType([*points.select(*keys).schema, *StructType.fromDDL(_FIT_FIELDS)])


def fit_to_record(fit: Fit, keys: Sequence[str]) -> dict:
    """Convert a completed fit to a record matching ``fit_schema``."""
    counts = np.rint(fit.mass).astype(np.int64)
    return {
        **dict(zip(keys, fit.group)),
        "k": fit.k,
        "restart_no": fit.restart_no,
        "starts": list(zip(*fit.starts)),
        "centers": list(zip(fit.cluster_ids, *fit.centers, counts, fit.inertia)),
        "inertia": math.fsum(fit.inertia),
    }


def fits_to_dataframe(
    points: DataFrame, keys: Sequence[str], fits: Iterable[Fit]
) -> DataFrame:
    """Convert completed fits on ``points`` to a DataFrame with one row per fit."""
    records = (fit_to_record(fit, keys) for fit in fits)
    return create_literal_df(points.sparkSession, records, fit_schema(points, keys))


def fit_from_centers(
    group: Group, plane: Plane, k: int, centers: Iterable[Sequence]
) -> Fit:
    """Initialize a fit from ``(cluster_id, lat, lon)`` tuples. Distance ties go to the lower id."""
    ids, *coords = zip(*sorted(center[:3] for center in centers))
    starts = np.array(coords)
    zeros = np.zeros(len(ids))
    return Fit(
        group, plane, k, ids, centers=starts, starts=starts, mass=zeros, inertia=zeros
    )


def collect_fits(
    centers: DataFrame, keys: Sequence[str], get_plane: PlaneLookup, mass: str = "0"
) -> list[Fit]:
    """Collect centers into one fit per layout: per group, and per ``k`` if that column exists."""
    k = "k" if "k" in centers.columns else "NULL AS k"
    layouts = defaultdict(list)
    for row in collect_model(
        centers.selectExpr(*CENTER_COLUMNS, k, f"{mass} AS mass", *keys)
    ):
        layouts[tuple(row[key] for key in keys), row.k].append(row)

    fits = []
    for (group, k), rows in layouts.items():
        fit = fit_from_centers(group, get_plane(group), k or len(rows), rows)
        fit.mass = np.array([row.mass for row in sorted(rows)], np.float64)
        fits.append(fit)
    return fits


def mark_best(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set ``is_best`` on the lowest-inertia restart per group and k. Ties go to the earliest."""
    window = Window.partitionBy(*keys, "k").orderBy("inertia", "restart_no")
    return fits.withColumn("is_best", F.row_number().over(window) == 1)


def filter_best_fits(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the best restart for each group and k."""
    return mark_best(fits, keys).where("is_best").drop("is_best")


def explode_centers(fits: DataFrame, *keys: str) -> DataFrame:
    """Explode each fit into one row per center, keeping the given columns."""
    return fits.select(*keys, F.inline("centers"))


def center_positions() -> Column:
    """Return the coordinates of a fit's ``centers`` as an ``array<struct<lat, lon>>`` column."""
    return F.expr(
        "transform(centers, c -> struct(c.centroid_lat AS lat, c.centroid_lon AS lon))"
    )
