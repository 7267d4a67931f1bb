"""Clustering quality metrics for layouts, using squared distance on the standardized plane."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonelab.functions.vectors import distance_tiles, scaled_squared_distance
from zonelab.operators.clustering.fits import (
    center_positions,
    explode_centers,
    collect_fits,
)
from zonelab.operators.clustering.kmeans import standardized_kmeans
from zonelab.operators.clustering.lloyd import Fit
from zonelab.operators.clustering.membership import compute_cluster_totals
from zonelab.operators.clustering.points import Block, Group, DistributedPoints
from zonelab.operators.clustering.scaling import Scaling
from zonelab.operators.sampling import seeded_sample
from zonelab.runtime import create_literal_df, run_concurrently
from zonelab.vocabulary import SWEEP_ZONE_COUNTS

SWEEP_ITERATIONS = 15

_QUALITY_FIELDS = "k bigint, n bigint, clusters bigint, silhouette double, wssse double"


class _ClusterStats(NamedTuple):
    """A layout with the size, mean and variance of each of its clusters."""

    group: Group
    layout: Fit
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def _describe_clusters(layout: Fit, totals: np.ndarray) -> _ClusterStats:
    fit = replace(layout)
    fit.move(totals)
    # Give empty clusters infinite variance so they are never the nearest cluster.
    variances = np.where(fit.mass > 0, fit.inertia / np.maximum(fit.mass, 1), np.inf)
    return _ClusterStats(
        layout.group, layout, fit.mass, fit.project(fit.centers), variances
    )


def _silhouette_sum(clusters: _ClusterStats, block: Block) -> np.ndarray:
    """Sum the silhouette scores of the block's points.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean
    plus the cluster's variance, so no pairwise distances are needed.
    """
    labels, _ = clusters.layout.assign(block)
    total = 0.0
    projected = clusters.layout.project(block.positions)
    for chunk, tile in distance_tiles(
        projected, clusters.means, scaled_squared_distance(1, 1)
    ):
        tile += clusters.variances[:, None]
        own_index = (labels[chunk], np.arange(tile.shape[1]))
        size = clusters.sizes[labels[chunk]]
        within = tile[own_index] * size / np.maximum(size - 1, 1)
        tile[own_index] = np.inf
        between = tile.min(axis=0)
        valid_mask = (size > 1) & (within != between)
        total += (
            (between - within)[valid_mask] / np.maximum(within, between)[valid_mask]
        ).sum()
    return np.array([total])


def layout_quality(
    points: DataFrame, centers: DataFrame, scaling: Scaling, *, silhouette: bool = True
) -> DataFrame:
    """Compute ``k``, ``n``, non-empty ``clusters``, ``silhouette`` and ``wssse`` per layout.

    Layouts without points are omitted. The silhouette requires a second pass, and is null if
    disabled or if there are fewer than two non-empty clusters.
    """
    keys = scaling.keys
    layouts = collect_fits(scaling.attach(centers), keys, scaling.planes.get)
    records, to_score = [], []
    for layout, totals in zip(layouts, compute_cluster_totals(points, keys, layouts)):
        sizes, _, _, costs = totals
        if not sizes.any():
            continue
        record = dict(zip(keys, layout.group), k=layout.k, n=int(sizes.sum()))
        record |= {"clusters": np.count_nonzero(sizes), "wssse": costs.sum()}
        records.append(record)
        if silhouette and record["clusters"] > 1:
            to_score.append((record, _describe_clusters(layout, totals)))
    if to_score:
        scored_records, clusters = zip(*to_score)
        distributed = DistributedPoints.of(
            points, keys, (stats.group for stats in clusters)
        )
        for record, (score,) in zip(
            scored_records, distributed.total(_silhouette_sum, clusters)
        ):
            record["silhouette"] = score / record["n"]
    schema = StructType(
        [*points.select(*keys).schema, *StructType.fromDDL(_QUALITY_FIELDS)]
    )
    return create_literal_df(points.sparkSession, records, schema)


def sweep_zone_counts(
    points: DataFrame,
    scaling: Scaling,
    ks: Sequence[int] = SWEEP_ZONE_COUNTS,
    max_iterations: int = SWEEP_ITERATIONS,
) -> DataFrame:
    """Fit each k on all points, compute its silhouette on a sample, and flag each group's best."""
    keys = [*scaling.keys, "k"]
    fits = standardized_kmeans(points, scaling, ks, max_iterations)
    centers = explode_centers(fits, *keys)
    full_metrics, sample_metrics = run_concurrently(
        points.sparkSession,
        lambda: layout_quality(points, centers, scaling, silhouette=False).drop(
            "silhouette"
        ),
        lambda: layout_quality(seeded_sample(points), centers, scaling).select(
            *keys, "silhouette"
        ),
    )
    sweep = fits.join(full_metrics, keys).join(sample_metrics, keys, "left")
    return mark_best_k(
        sweep.select(
            *keys, "n", center_positions().alias("centers"), "wssse", "silhouette"
        ),
        scaling.keys,
    )


def mark_best_k(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set ``is_best`` on each group's highest silhouette, breaking ties by smallest k."""
    window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("silhouette"), "k")
    return sweep.withColumn("is_best", F.row_number().over(window) == 1)
