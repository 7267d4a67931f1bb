"""Jobs that find the hubs of the trip network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.functions.labels import quoted
from zonelab.operators.demand import route_volumes
from zonelab.operators.graph import (
    cell_edges,
    graph_size,
    label_cell_nodes,
    node_degrees,
    top_hubs,
)
from zonelab.operators.pagerank import converged_pagerank, pagerank
from zonelab.plans.era_tables import zone_flows
from zonelab.plans.trips import read_trips
from zonelab.runtime import materialize, resolve_output_folder, run_concurrently
from zonelab.sources.documents import write_documents, write_report
from zonelab.sources.inputs import DataDirWithOutputs

MIN_EDGE_TRIPS = 50
HUBS_FILE = "pagerank_hubs.json"
GRAPH_SIZE_FILE = "graph_size.json"


def _build_high_volume_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    if isinstance(data_dir, DataDirWithOutputs):
        routes = data_dir.read(spark, "od_matrix")
        return cell_edges(routes.where(F.col("trip_volume") >= MIN_EDGE_TRIPS))
    return cell_edges(
        route_volumes(read_trips(spark, data_dir), min_trips=MIN_EDGE_TRIPS)
    )


def od_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's degrees and trip volumes in the high-volume graph, plus the graph size."""
    degrees = materialize(node_degrees(_build_high_volume_edges(spark, data_dir)))
    size = graph_size(degrees).select(F.struct("*")).scalar()
    return (
        label_cell_nodes(degrees)
        .withColumn("size", size)
        .selectExpr(
            "node",
            "if(out_edges > 0, lat, NULL) AS origin_lat",
            "if(out_edges > 0, lon, NULL) AS origin_lon",
            "out_edges",
            "in_edges",
            "out_volume",
            "in_volume",
            "size.*",
        )
    )


def pagerank_hubs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top 25 pickup cells by PageRank, using routes with at least 50 trips."""
    folder = resolve_output_folder(spark, output_dir)
    ranks = materialize(pagerank(_build_high_volume_edges(spark, data_dir)))
    run_concurrently(
        spark,
        lambda: write_report(top_hubs(ranks), folder, HUBS_FILE, "-pagerank"),
        lambda: write_documents(graph_size(ranks), folder, quoted(GRAPH_SIZE_FILE)),
    )
    return top_hubs(ranks)


def cell_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every cell in the unfiltered trip graph."""
    edges = cell_edges(route_volumes(read_trips(spark, data_dir)))
    return label_cell_nodes(converged_pagerank(edges)).select(
        "node", "lat", "lon", "pagerank"
    )


def pagerank_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cell PageRank separately for each period, to compare hubs across periods."""
    edges = cell_edges(
        route_volumes(read_trips(spark, data_dir), "time_period"), "time_period"
    )
    ranks = converged_pagerank(edges, ["time_period"])
    return label_cell_nodes(ranks).select("time_period", "node", "pagerank")


def zone_pagerank_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone PageRank separately for each era, to compare hubs across fleets."""
    flows = zone_flows(spark, data_dir)
    edges = flows.selectExpr(
        "era", "origin_zone AS src", "dest_zone AS dst", "trips AS weight"
    )
    return converged_pagerank(edges, ["era"]).selectExpr(
        "era", "node AS zone_id", "pagerank"
    )
