"""Drift of layout centers between periods.

The drift between two layouts is the mean distance from each center to its nearest neighbor in the
other layout, averaged over both directions. It is not a one-to-one matching.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelab.functions.labels import label_array, label_position
from zonelab.functions.vectors import nearest_km, sites_on_sphere
from zonelab.vocabulary import PEAKS_FIRST, PERIODS


def pack_sites(centers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the centers into a sorted ``sites`` array per ``keys`` and ``period``."""
    sites = "sort_array(collect_list(struct(centroid_lat AS lat, centroid_lon AS lon))) AS sites"
    return centers.groupBy(*keys, "period").agg(F.expr(sites))


def _drift_matrices(*layouts: pa.Array) -> pa.Array:
    """Compute each row's flattened pairwise drift matrix, with nulls for missing layouts."""
    num_layouts = len(layouts)
    matrices = np.full((len(layouts[0]), num_layouts, num_layouts), np.nan)
    for matrix, sites in zip(matrices, zip(*map(sites_on_sphere, layouts))):
        sizes = np.array([layout.shape[1] for layout in sites])
        all_sites = np.hstack(sites)
        layout_ids = np.repeat(np.arange(num_layouts), sizes)
        for layout_id in np.flatnonzero(sizes):
            total_km = np.bincount(
                layout_ids, nearest_km(all_sites, sites[layout_id]), num_layouts
            )
            matrix[:, layout_id] = total_km / np.maximum(sizes, 1)
    matrices = (matrices + matrices.transpose(0, 2, 1)) / 2
    offsets = np.arange(0, matrices.size + 1, num_layouts * num_layouts, dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrices.ravel(), from_pandas=True)
    )


def period_drift(layouts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``drift_km`` for all 16 pairs of ``period_a`` and ``period_b`` in each group.

    ``layouts`` has one row of ``sites`` per ``keys`` and ``period``. The drift is null where either
    layout is missing. A group's four layouts are pivoted into one row to avoid shuffling pairs of
    centers.
    """
    pivoted_df = layouts.groupBy(*keys).agg(
        *(
            F.expr(f"get(collect_list(if(period = '{p}', sites, NULL)), 0) AS {p}")
            for p in PERIODS
        )
    )
    matrix = F.arrow_udf(_drift_matrices, "array<double>")(*PERIODS)
    return pivoted_df.select(*keys, F.posexplode(matrix)).selectExpr(
        *keys,
        f"{label_array(PERIODS)}[int(pos / {len(PERIODS)})] AS period_a",
        f"{label_array(PERIODS)}[pos % {len(PERIODS)}] AS period_b",
        "col AS drift_km",
    )


def drift_matrix(drift: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot drift to one row per ``period`` and one column per period, such as ``am_peak_km``."""
    return drift.groupBy(*keys, F.expr("period_a AS period")).agg(
        *(
            F.expr(f"max(if(period_b = '{p}', drift_km, NULL)) AS {p.lower()}_km")
            for p in PERIODS
        )
    )


def mean_drift(drift: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``avg_drift_km`` over unordered pairs of distinct periods that both have a layout."""
    pairs = drift.where("period_a < period_b")
    return pairs.groupBy(*keys).agg(F.expr("avg(drift_km) AS avg_drift_km"))


def drift_report(layouts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute drift between each group's layouts, rounded to the meter, and flag the largest."""
    drift = period_drift(layouts, keys).where("drift_km IS NOT NULL")
    return mark_largest(
        drift.withColumn("drift_km", F.round("drift_km", 3)), keys, PEAKS_FIRST
    )


def mark_largest(
    drift: DataFrame, keys: Sequence[str], period_order: Sequence[str]
) -> DataFrame:
    """Set ``is_largest`` on each group's maximum drift.

    Only pairs where ``period_a`` precedes ``period_b`` in ``period_order`` are eligible. Ties go to
    the earliest pair.
    """
    a, b = (
        F.expr(label_position(name, period_order)) for name in ("period_a", "period_b")
    )
    window = Window.partitionBy(*keys).orderBy(a >= b, F.desc("drift_km"), a, b)
    return drift.withColumn("is_largest", (a < b) & (F.row_number().over(window) == 1))
