"""Normalize trip feeds with different schemas to a common set of zones.

Functions here take ``eras``, a mapping from era name to a trips DataFrame in its source schema.
Any subset of the eras is supported, as batch or streaming DataFrames.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.functions.calendar import in_year, time_period_of
from zonelab.functions.labels import parse_zone_id, quoted
from zonelab.operators.trips import CITY_RULES, filter_valid_trips
from zonelab.operators.zones import (
    ZONE_COLUMNS,
    ZoneIndex,
    merged_centroids,
    shape_centroids,
    shapes_per_id,
)
from zonelab.vocabulary import POINT_ERA

ERA_TABLE_KEYS = ("era", "period", *ZONE_COLUMNS)
ERA_TABLE_SCHEMA = """
    era string, period string, zone_id bigint, zone_name string, borough string,
    lat double, lon double, trips bigint"""

_PICKUP = ("pickup_latitude", "pickup_longitude")
_DROPOFF = ("dropoff_latitude", "dropoff_longitude")


@dataclass(frozen=True)
class ZoneFeed:
    """Pickup time and zone column names of a zone-level feed, with an optional year filter."""

    time: str = "pickup_datetime"
    pickup: str = "pulocationid"
    dropoff: str = "dolocationid"
    year: int | None = None
    ids_are_text: bool = False

    def in_era(self) -> str:
        """Return a SQL predicate for pickups in the era's year; always true if no year is set."""
        return "true" if self.year is None else in_year(self.time, self.year)

    def zone_id(self, column: str) -> str:
        """Return SQL that reads a zone column as an integer id, or null if it cannot be parsed."""
        return parse_zone_id(column) if self.ids_are_text else column


ZONE_FEEDS = {
    "green_2015": ZoneFeed(
        pickup="pickup_location_id", dropoff="dropoff_location_id", ids_are_text=True
    ),
    "yellow_2024": ZoneFeed(time="tpep_pickup_datetime", year=2024),
    "fhvhv_2019": ZoneFeed(year=2019),
    "fhvhv_2024": ZoneFeed(year=2024),
}


def union_with_labels(dfs: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union the DataFrames, prepending a ``column`` that holds each row's source name."""
    labeled = (
        df.selectExpr(f"{quoted(name)} AS {column}", "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled)


def _union_eras(
    eras: Mapping[str, DataFrame],
    map_point_feed: Callable[[DataFrame], DataFrame],
    map_zone_feed: Callable[[DataFrame, ZoneFeed], DataFrame],
) -> DataFrame:
    """Map each era to a common schema using the function for its feed type, then union them."""
    normalized = {
        era: (
            map_point_feed(trips)
            if era == POINT_ERA
            else map_zone_feed(trips, ZONE_FEEDS[era])
        )
        for era, trips in eras.items()
    }
    return union_with_labels(normalized, "era")


def harmonize(
    eras: Mapping[str, DataFrame], zones: DataFrame, *, once_per_id: bool = False
) -> DataFrame:
    """Normalize all pickups to ``era``, ``pickup_datetime``, ``period`` and ``zone_id``.

    A valid point-level pickup yields one row per containing shape or, with ``once_per_id``, one per
    distinct zone id. Ids reported by zone-level feeds are not validated against ``zones``.
    """

    def map_point_feed(raw: DataFrame) -> DataFrame:
        matched = ZoneIndex(zones, distinct=once_per_id).join(
            filter_valid_trips(raw), *_PICKUP
        )
        return matched.selectExpr("pickup_datetime", "zone_id")

    def map_zone_feed(trips: DataFrame, feed: ZoneFeed) -> DataFrame:
        return trips.where(f"{feed.in_era()} AND {feed.pickup} IS NOT NULL").selectExpr(
            f"{feed.time} AS pickup_datetime", f"{feed.zone_id(feed.pickup)} AS zone_id"
        )

    return _union_eras(eras, map_point_feed, map_zone_feed).selectExpr(
        "era",
        "pickup_datetime",
        f"{time_period_of('hour(pickup_datetime)')} AS period",
        "zone_id",
    )


def count_pickups(pickups: DataFrame) -> DataFrame:
    """Count ``trips`` per era, period and zone id. Aggregating before joins avoids skew."""
    return pickups.groupBy("era", "period", "zone_id").agg(F.expr("count(*) AS trips"))


def place_counts(counts: DataFrame, centroids: DataFrame) -> DataFrame:
    """Join pickup counts to centroids, dropping unknown ids and counting trips once per shape."""
    shape_counts = centroids.groupBy(*ZONE_COLUMNS).agg(F.expr("count(*) AS shapes"))
    return counts.join(shape_counts, "zone_id").selectExpr(
        *ERA_TABLE_KEYS, "trips * shapes AS trips"
    )


def count_by_zone(eras: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Build the era table: pickups per era, period and zone, with the zone's name and centroid."""
    return place_counts(count_pickups(harmonize(eras, zones)), shape_centroids(zones))


def merged_era_table(eras: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Build the era table with shapes merged by zone id to avoid double-counting pickups."""
    counts = count_pickups(harmonize(eras, zones, once_per_id=True))
    return counts.join(merged_centroids(zones), "zone_id").select(
        "era", "period", "zone_id", "shapes", "lat", "lon", "trips"
    )


def flows_between_zones(eras: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Count ``trips`` per era, ``origin_zone`` and ``dest_zone``, where both zones have a shape."""
    endpoints = {"origin_zone": _PICKUP, "dest_zone": _DROPOFF}

    def map_point_feed(raw: DataFrame) -> DataFrame:
        index = ZoneIndex(zones, distinct=True)
        trips = filter_valid_trips(raw)
        for zone_col, coord_cols in endpoints.items():
            trips = index.join(trips, *coord_cols).withColumnRenamed(
                "zone_id", zone_col
            )
        return trips.select(*endpoints)

    def map_zone_feed(trips: DataFrame, feed: ZoneFeed) -> DataFrame:
        return trips.where(feed.in_era()).selectExpr(
            f"{feed.zone_id(feed.pickup)} AS origin_zone",
            f"{feed.zone_id(feed.dropoff)} AS dest_zone",
        )

    routes = _union_eras(eras, map_point_feed, map_zone_feed).groupBy("era", *endpoints)
    flows = routes.agg(F.expr("count(*) AS trips"))
    known_zones = shapes_per_id(zones)
    for zone_col in endpoints:
        flows = flows.join(known_zones, F.expr(f"{zone_col} = zone_id"), "left_semi")
    return flows


def reconcile(eras: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Reconcile each era's source rows with its dropped rows, counted rows and era table trips."""

    def map_point_feed(raw: DataFrame) -> DataFrame:
        # Null out the coordinates of rejected trips so the spatial join cannot fan them out.
        is_valid = CITY_RULES.passes()
        points = raw.selectExpr(
            f"{is_valid} AS kept", *(f"if({is_valid}, {c}, NULL) {c}" for c in _PICKUP)
        )
        return ZoneIndex(zones).left_join(points, *_PICKUP).select("kept", "zone_id")

    def map_zone_feed(trips: DataFrame, feed: ZoneFeed) -> DataFrame:
        return trips.selectExpr(
            f"{feed.in_era()} AS kept", f"{feed.zone_id(feed.pickup)} zone_id"
        )

    drop_reasons = {
        "filtered_rows": "kept IS NOT TRUE",
        "no_zone_rows": "kept AND zone_id IS NULL",
        "unknown_zone_rows": "kept AND zone_id IS NOT NULL AND shapes IS NULL",
    }
    outcomes = (
        _union_eras(eras, map_point_feed, map_zone_feed)
        .groupBy("era", "kept", "zone_id")
        .agg(F.expr("count(*) AS matches"))
        .join(shapes_per_id(zones), "zone_id", "left")
        .groupBy("era")
        .agg(
            *(
                F.expr(f"sum(if({cond}, matches, 0)) AS {name}")
                for name, cond in drop_reasons.items()
            ),
            F.expr("sum(if(kept, matches * shapes, 0)) AS trips"),
        )
    )
    # Dropped rows appear once above, but counted rows can fan out, so derive those by subtraction.
    source_counts = {
        era: trips.selectExpr("count(*) AS source_rows") for era, trips in eras.items()
    }
    counted_rows_sql = f"source_rows - {' - '.join(drop_reasons)} AS counted_rows"
    summary = (
        union_with_labels(source_counts, "era").join(outcomes, "era", "left").fillna(0)
    )
    return summary.selectExpr(
        "era", "source_rows", *drop_reasons, counted_rows_sql, "trips"
    )


def delivery_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each loaded table, per ``file_month`` and in total."""
    return (
        union_with_labels(
            {name: df.select("file_month") for name, df in tables.items()}, "tbl"
        )
        .groupBy("tbl", "file_month")
        .agg(F.expr("count(*) AS month_rows"))
        .selectExpr("*", "sum(month_rows) OVER (PARTITION BY tbl) AS table_rows")
    )
