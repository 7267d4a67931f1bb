"""Parse saved centroid documents, check whether they can be reused, and score complete plans.

``documents`` has one JSON ``body`` per ``time_period`` and any other keys, such as ``plan_id``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from zonelab.functions.geo import haversine_km
from zonelab.functions.labels import label_array
from zonelab.functions.vectors import nearest_km, to_unit_vectors, sites_on_sphere
from zonelab.operators.gain import reduction_pct
from zonelab.operators.joins import broadcast_row_limit, join_lookup
from zonelab.runtime import collect_at_most
from zonelab.sources.documents import parse_json_bodies
from zonelab.vocabulary import BASELINE_PERIOD, PERIODS

LAYOUT_SCHEMA = """
    era string, k bigint,
    centroids array<struct<
        cluster_id bigint, centroid_lat double, centroid_lon double, trip_count bigint>>"""

REUSE = "reuse"


def parse_layouts(documents: DataFrame) -> DataFrame:
    """Replace each JSON ``body`` with its parsed ``document``, which is null if parsing fails."""
    return parse_json_bodies(documents, LAYOUT_SCHEMA)


def explode_centroids(parsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each document into one row per centroid, with its array index as ``entry_no``."""
    entries = parsed_df.select(
        *keys, "document.era", "document.k", F.posexplode("document.centroids")
    )
    return entries.select(
        *keys, F.col("pos").cast("bigint").alias("entry_no"), "era", "k", "col.*"
    )


def layout_sites(parsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract each document's ``period`` and ``sites``, the centroids that have both coordinates.

    Documents with no sites are dropped.
    """
    sites = F.expr("""
        filter(transform(document.centroids, c -> struct(c.centroid_lat lat, c.centroid_lon lon)),
               site -> site.lat IS NOT NULL AND site.lon IS NOT NULL)""")
    layouts = parsed_df.select(
        *keys, F.col("time_period").alias("period"), sites.alias("sites")
    )
    return layouts.where(F.size("sites") > 0)


def reuse_status(k: int | None) -> Column:
    """Return a document's reuse status for a run with ``k`` zones. ``None`` matches any count."""
    k_match = F.lit(True) if k is None else F.col("document.k") == k
    return (
        F.when(F.col("document").isNull(), "unreadable")
        .when(k_match, REUSE)
        .otherwise("other_k")
    )


def plan_resumption(
    parsed_df: DataFrame, keys: Sequence[str], k: int | None
) -> DataFrame:
    """Return ``status`` and ``saved_k`` for each plan's four periods, including missing ones."""
    state = F.struct(
        reuse_status(k).alias("status"), F.col("document.k").alias("saved_k")
    )
    plans = parsed_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("time_period", state))).alias(
            "saved"
        )
    )
    saved_state = F.try_element_at("saved", F.col("time_period"))
    return plans.withColumn("time_period", F.explode(F.lit(list(PERIODS)))).select(
        *keys,
        "time_period",
        F.coalesce(saved_state["status"], F.lit("missing")).alias("status"),
        saved_state["saved_k"].alias("saved_k"),
    )


def score_plans(
    layouts: DataFrame, points: DataFrame, baseline: str = BASELINE_PERIOD
) -> DataFrame:
    """Compute the demand-weighted mean dispatch distance per era for plans covering all periods.

    Each layout is reduced to two values per era: its own period's contribution to ``adaptive_km``,
    and its ``static_km`` if used all day. Demand that fits the broadcast limit is shipped in the
    task closure so that layouts are scored map-side; larger demand uses a salted join.
    """
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("era"))
    demand = points.select("era", "period", "lat", "lon", share.alias("share"))
    sized_df = layouts.withColumn("centers", F.size("sites").cast("bigint"))
    rows = collect_at_most(demand, broadcast_row_limit(demand))
    scores = (
        _score_by_join(sized_df, demand)
        if rows is None
        else _score_in_place(sized_df, rows)
    )
    return (
        scores.groupBy("plan_id", "era")
        .agg(
            F.count("*").alias("periods"),
            F.max("centers").alias("max_centers"),
            F.sum("own_km").alias("adaptive_km"),
            F.sum(F.when(F.col("period") == baseline, F.col("all_day_km"))).alias(
                "static_km"
            ),
        )
        .where(F.col("periods") == len(PERIODS))
        .drop("periods")
        .withColumn("gain_pct", reduction_pct())
    )


def _score_in_place(layouts: DataFrame, demand: Sequence[Row]) -> DataFrame:
    eras = sorted({row.era for row in demand})
    coord_idx = {
        coord: i
        for i, coord in enumerate(sorted({(row.lat, row.lon) for row in demand}))
    }
    unit_vectors = to_unit_vectors(*np.reshape(list(coord_idx), (-1, 2)).T)
    weights = {period: np.zeros((len(eras), len(coord_idx))) for period in PERIODS}
    for era, period, lat, lon, share in demand:
        weights[period][eras.index(era), coord_idx[lat, lon]] += share
    all_day_weights = sum(weights.values())
    score_type = pa.struct(
        {"era": pa.string(), "own_km": pa.float64(), "all_day_km": pa.float64()}
    )

    @F.arrow_udf("array<struct<era string, own_km double, all_day_km double>>")
    def score_layouts(periods: pa.Array, sites: pa.Array) -> pa.Array:
        scores = []
        for period, centers in zip(periods.to_pylist(), sites_on_sphere(sites)):
            distances = nearest_km(unit_vectors, centers)
            scores.append(
                list(
                    zip(eras, weights[period] @ distances, all_day_weights @ distances)
                )
            )
        return pa.array(scores, pa.list_(score_type))

    scores_by_era = F.inline(score_layouts("period", "sites"))
    return layouts.select("plan_id", "period", "centers", scores_by_era)


def _score_by_join(layouts: DataFrame, demand: DataFrame) -> DataFrame:
    replicated_demand = demand.withColumnRenamed("period", "demand_period").selectExpr(
        "*", f"explode({label_array(PERIODS)}) AS period"
    )
    distance = haversine_km("lat", "lon", "site.lat", "site.lon")
    weighted_km = F.expr(f"share * array_min(transform(sites, site -> {distance}))")
    return (
        join_lookup(layouts, replicated_demand, ["period"])
        .withColumn("km", weighted_km)
        .groupBy("plan_id", "period", "centers", "era")
        .agg(
            F.expr("sum(if(demand_period = period, km, 0D)) AS own_km"),
            F.sum("km").alias("all_day_km"),
        )
    )
