"""Count internal, outbound and inbound trips per zone to assess zone-based vehicle routing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.functions.labels import quoted
from zonelab.operators.nearest import CenterIndex
from zonelab.runtime import materialize
from zonelab.vocabulary import BASELINE_PERIOD

_ZONING_KEYS = ["zoning", "time_period"]


def dispatch_flows(
    trips: DataFrame, centers: DataFrame, baseline: str = BASELINE_PERIOD
) -> DataFrame:
    """Count the ``trips`` from each ``pickup_id`` to each ``dropoff_id``, per zoning and period.

    Pickups and dropoffs are assigned to their nearest center. The 'adaptive' ``zoning`` uses the
    layout of the trip's period, and 'static' uses the baseline layout. Ids are null if that layout
    is missing. Both zonings are counted in one scan, and only the counts are shuffled.
    """
    index = CenterIndex(centers, ["time_period"])
    stack_args = []
    for zoning, layout_key in (("adaptive", {}), ("static", {"time_period": baseline})):
        stack_args.append(quoted(zoning))
        for end in ("pickup", "dropoff"):
            stack_args.append(column := f"{zoning}_{end}")
            trips = index.attach(
                trips, f"{end}_lat", f"{end}_lon", cluster_id=column, **layout_key
            )
    stack_expr = f"stack(2, {', '.join(stack_args)}) AS (zoning, pickup_id, dropoff_id)"
    routes = trips.selectExpr("time_period", stack_expr).groupBy(
        *_ZONING_KEYS, "pickup_id", "dropoff_id"
    )
    return routes.agg(F.count("*").alias("trips"))


def zone_balance(
    trips: DataFrame, centers: DataFrame, baseline: str = BASELINE_PERIOD
) -> DataFrame:
    """Aggregate flows per zoning and center, including idle centers, for each period with trips.

    ``pickups`` and ``dropoffs`` count the trips that start and end in the zone, ``internal_trips``
    counts those that do both, and ``net_inflow`` is its net gain in vehicles. ``contained_share``
    is the fraction of the period's trips that stay within a single zone. Missing layouts produce
    no rows.
    """
    flows = materialize(dispatch_flows(trips, centers, baseline))
    stack_expr = """stack(2, pickup_id, trips, 0L, if(pickup_id = dropoff_id, trips, 0L),
                        dropoff_id, 0L, trips, 0L) AS (cluster_id, starting, ending, staying)"""
    assigned_flows = flows.where("pickup_id IS NOT NULL AND dropoff_id IS NOT NULL")

    layout_expr = f"if(zoning = 'static', {quoted(baseline)}, time_period) AS layout"
    layouts = flows.selectExpr(*_ZONING_KEYS, layout_expr).distinct()
    all_zones = layouts.join(
        centers.selectExpr("time_period AS layout", "cluster_id"), "layout"
    )
    window = "OVER (PARTITION BY zoning, time_period)"
    return (
        assigned_flows.selectExpr(*_ZONING_KEYS, stack_expr)
        .union(all_zones.selectExpr(*_ZONING_KEYS, "cluster_id", "0L", "0L", "0L"))
        .groupBy(*_ZONING_KEYS, "cluster_id")
        .agg(
            F.sum("starting").alias("pickups"),
            F.sum("ending").alias("dropoffs"),
            F.sum("staying").alias("internal_trips"),
        )
        .selectExpr(
            "*",
            "dropoffs - pickups AS net_inflow",
            f"try_divide(sum(internal_trips) {window}, sum(pickups) {window}) AS contained_share",
        )
    )
