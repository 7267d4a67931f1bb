"""Distribution of each zone's trips across the zones of another layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.operators.gain import with_dispatch_distances
from zonelab.vocabulary import BASELINE_PERIOD


def handover_shares(
    trips: DataFrame, centers: DataFrame, baseline: str = BASELINE_PERIOD
) -> DataFrame:
    """Count ``trips`` per period, baseline zone and adaptive zone.

    ``zone_share`` is the pair's fraction of the baseline zone's trips. A baseline zone's successor
    is the adaptive zone with the largest share, with ties broken by lowest id. ``kept_share`` is
    the fraction of a period's trips in successor zones. Trips missing either layout are excluded.

    Trips are pre-aggregated map-side, so the window functions process one row per pair of zones.
    """
    by_zone = "PARTITION BY time_period, static_id"
    by_period = "PARTITION BY time_period"
    successor_trips = f"sum(if(is_successor, trips, 0)) OVER ({by_period})"
    # A filter on the ids would be pushed down below the search, making Spark evaluate it twice.
    return (
        with_dispatch_distances(trips, centers, baseline, ids=True)
        .groupBy("time_period", "static_id", "adaptive_id")
        .agg(F.expr("count(static_id, adaptive_id) AS trips"))
        .where("trips > 0")
        .selectExpr(
            "*",
            f"trips / sum(trips) OVER ({by_zone}) AS zone_share",
            f"row_number() OVER ({by_zone} ORDER BY trips DESC, adaptive_id) = 1 AS is_successor",
        )
        .selectExpr(
            "*", f"{successor_trips} / sum(trips) OVER ({by_period}) AS kept_share"
        )
    )
