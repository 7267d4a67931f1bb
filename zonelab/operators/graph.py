"""The directed trip graph. Edges are unique by ``(src, dst)`` and have a positive ``weight``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.functions.geo import cell_label

HUB_COUNT = 25


def cell_edges(routes: DataFrame, *keys: str) -> DataFrame:
    """Convert route volumes to weighted edges between ``struct<lat, lon>`` cell nodes."""
    return routes.selectExpr(
        *keys,
        "struct(origin_lat AS lat, origin_lon AS lon) AS src",
        "struct(dest_lat AS lat, dest_lon AS lon) AS dst",
        "trip_volume AS weight",
    )


def label_cell_nodes(nodes: DataFrame) -> DataFrame:
    """Replace each cell ``node`` with its label, and add its coordinates as ``lat`` and ``lon``."""
    label = cell_label("node.lat", "node.lon")
    return nodes.selectExpr(
        f"{label} AS node", "node.lat", "node.lon", "* EXCEPT (node)"
    )


def node_degrees(edges: DataFrame, *keys: str) -> DataFrame:
    """Compute in/out degree and total weight per ``node``. Self-loops count in both directions."""
    endpoints = edges.selectExpr(
        *keys, "weight", "stack(2, src, true, dst, false) AS (node, leaves)"
    )
    return endpoints.groupBy(*keys, "node").agg(
        F.expr("count_if(leaves) AS out_edges"),
        F.expr("count_if(NOT leaves) AS in_edges"),
        F.expr("sum(if(leaves, weight, 0)) AS out_volume"),
        F.expr("sum(if(leaves, 0, weight)) AS in_volume"),
    )


def graph_size(degrees: DataFrame) -> DataFrame:
    """Return a single row with the ``graph_nodes`` and ``graph_edges`` counts."""
    return degrees.selectExpr(
        "count(*) AS graph_nodes", "nvl(sum(out_edges), 0) AS graph_edges"
    )


def top_hubs(ranks: DataFrame, count: int = HUB_COUNT) -> DataFrame:
    """Return the highest-ranked cells that have outgoing trips, with their coordinates."""
    return (
        label_cell_nodes(ranks.where("out_edges > 0"))
        .selectExpr("node", "pagerank", "lat AS origin_lat", "lon AS origin_lon")
        .orderBy(F.desc("pagerank"), "node")
        .limit(count)
    )
