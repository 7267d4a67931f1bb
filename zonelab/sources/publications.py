"""File names and schemas of the JSON documents that jobs publish to an output folder.

Each document is a summary whose size depends on the grid, the zones or the number of centers,
never on the number of trips.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.functions.labels import display_name, label_position, quoted
from zonelab.functions.nesting import ordered_list, ordered_map
from zonelab.sources.documents import parse_json_bodies, read_documents, write_documents
from zonelab.sources.files import Folder
from zonelab.vocabulary import ERA_LABELS, PEAKS_FIRST, PERIODS

HEAT_FOLDER = "heat"
PERIOD_LAYOUT_FOLDER = "layouts"
ERA_LAYOUT_FOLDER = "era_layouts"
MAP_FOLDER = "era_maps"
CENTROID_FILE = "centroids.json"
ROUTING_FILE = "routing_summary.json"
SWEEP_FILE = "sweep_summary.json"
METRICS_FILE = "era_metrics.json"
SUMMARY_FILE = "era_summary.json"

_CENTROIDS = ordered_list("struct(cluster_id, centroid_lat, centroid_lon, trip_count)")
_ERA_ORDER = label_position("era", ERA_LABELS)


def _collect_triples(*order_by: str, only: str = "true") -> str:
    """Build SQL to collect ``[lat, lon, trips]`` arrays. VARIANT keeps the count an integer."""
    points = ordered_list(f"if({only}, struct(lat, lon, trips), NULL)", *order_by)
    triple = "array(p.lat::variant, p.lon::variant, p.trips::variant)"
    return f"transform(array_compact({points}), p -> {triple})"


def _map_by_period(value: str) -> str:
    return ordered_map("period", value, label_position("period", PERIODS))


def write_heat_layers(
    cells: DataFrame, folder: str, *, replace_all: bool = True
) -> None:
    """Write one document per period with its maximum trip count and cells by descending count."""
    layers = cells.groupBy(F.expr("time_period AS period")).agg(
        F.expr("max(trips) AS max"), F.expr(f"{_collect_triples('-trips')} AS cells")
    )
    write_documents(
        layers, f"{folder}/{HEAT_FOLDER}", "period || '.json'", replace_all=replace_all
    )


def write_period_layouts(centers: DataFrame, folder: str) -> None:
    """Write one centroid document per ``time_period`` in ``centers``, with the requested ``k``."""
    layouts = centers.groupBy(F.expr("time_period AS period"), "k").agg(
        F.expr(f"{_CENTROIDS} AS centroids")
    )
    write_documents(
        layouts, f"{folder}/{PERIOD_LAYOUT_FOLDER}", f"period || '/{CENTROID_FILE}'"
    )


def read_period_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``time_period`` and unparsed ``body`` of each centroid document in a folder."""
    layouts = Folder(spark, f"{folder}/{PERIOD_LAYOUT_FOLDER}")
    names = [
        name
        for period in PERIODS
        if layouts.exists(name := f"{period}/{CENTROID_FILE}")
    ]
    documents = read_documents(spark, layouts.path, names)
    return documents.selectExpr("split_part(doc_path, '/', -2) AS time_period", "body")


def write_routing_summary(gain: DataFrame, folder: str, baseline: str) -> None:
    """Write one document with each period's gain over the ``baseline`` layout."""
    result_struct = (
        "struct(time_period AS period, adaptive_km, static_km, reduction_pct, n)"
    )
    summary = gain.selectExpr(
        f"{quoted(baseline)} AS static_baseline",
        f"{ordered_list(result_struct, label_position('time_period', PEAKS_FIRST))} AS results",
    )
    write_documents(summary, folder, quoted(ROUTING_FILE))


def read_routing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read a routing summary as one row per ``time_period``, each with the ``static_baseline``."""
    schema = """
        static_baseline string,
        results array<struct<period string, n bigint, adaptive_km double, static_km double,
                             reduction_pct double>>"""
    summary = parse_json_bodies(read_documents(spark, folder, [ROUTING_FILE]), schema)
    results = summary.selectExpr("document.static_baseline", "inline(document.results)")
    return results.withColumnRenamed("period", "time_period")


def write_sweep_summary(sweep: DataFrame, best_k: DataFrame, folder: str) -> None:
    """Write each swept period's scores by k, and the ``k`` in ``best_k`` for every period."""
    scores = sweep.groupBy("time_period").agg(
        F.expr(f"{ordered_list('struct(k, silhouette, wssse)')} AS scores")
    )
    periods = best_k.join(scores, "time_period", "left").withColumnRenamed(
        "time_period", "period"
    )
    summary = periods.selectExpr(
        f"map_filter({_map_by_period('scores')}, (period, tried) -> tried IS NOT NULL) AS results",
        f"{_map_by_period('k')} AS best_k",
    )
    write_documents(summary, folder, quoted(SWEEP_FILE))


def write_era_layouts(centers: DataFrame, folder: str) -> None:
    """Write one centroid document per era and period, where ``k`` is the number of centers."""
    layouts = centers.groupBy("era", "period").agg(
        F.expr("count(*) AS k"), F.expr(f"{_CENTROIDS} AS centroids")
    )
    name_expr = f"concat_ws('/', era, period, '{CENTROID_FILE}')"
    write_documents(
        layouts, f"{folder}/{ERA_LAYOUT_FOLDER}", name_expr, replace_all=True
    )


def write_map_layers(points: DataFrame, centers: DataFrame, folder: str) -> None:
    """Write one document per era with zone and center trip counts for each period with demand."""
    zones = points.selectExpr(
        "era",
        "period",
        "true AS is_zone",
        "round(lat, 5) AS lat",
        "round(lon, 5) AS lon",
        "trips",
    )
    centroids = centers.selectExpr(
        "era", "period", "false", "centroid_lat", "centroid_lon", "trip_count"
    )
    layers = {"centroids": "NOT is_zone", "zones": "is_zone"}
    maps = (
        zones.union(centroids)
        .groupBy("era", "period")
        .agg(
            *(
                F.expr(f"{_collect_triples(only=predicate)} AS {layer}")
                for layer, predicate in layers.items()
            )
        )
        .where("size(zones) > 0")
        .groupBy("era", F.expr(f"{display_name('era', ERA_LABELS)} AS label"))
        .agg(*(F.expr(f"{_map_by_period(layer)} AS {layer}") for layer in layers))
    )
    write_documents(maps, f"{folder}/{MAP_FOLDER}", "era || '.json'", replace_all=True)


def read_map_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's map documents as one row per ``[lat, lon, trips]`` triple."""
    layer_type = "map<string, array<array<double>>>"
    schema = f"era string, label string, centroids {layer_type}, zones {layer_type}"
    names = Folder(spark, folder).entries(MAP_FOLDER)
    id_columns = ("era", "label", "period", "layer")
    return (
        parse_json_bodies(
            read_documents(spark, f"{folder}/{MAP_FOLDER}", names), schema
        )
        .select("document.*")
        .unpivot(["era", "label"], ["centroids", "zones"], "layer", "periods")
        .selectExpr("*", "explode(periods) AS (period, triples)")
        .selectExpr(*id_columns, "explode(triples) AS triple")
        .selectExpr(
            *id_columns,
            "triple[0] AS lat",
            "triple[1] AS lon",
            "bigint(triple[2]) AS trips",
        )
    )


def write_era_metrics(
    era_metrics: DataFrame, period_metrics: DataFrame, folder: str
) -> None:
    """Write each era's rollups and ``per_period`` rows as one document nested by scope and era."""
    period_struct = """
        struct(trips, manhattan_share, entropy, mean_radius_km, adaptive_km, static_km, gain_pct)"""
    era_struct = "struct(manhattan_share, mean_radius_km, avg_drift_km, avg_gain_pct, per_period)"
    keys = ["study_scope", "era"]
    document = (
        period_metrics.groupBy(keys)
        .agg(F.expr(f"{_map_by_period(period_struct)} AS per_period"))
        .join(era_metrics, keys)
        .groupBy("study_scope")
        .agg(F.expr(f"{ordered_map('era', era_struct, _ERA_ORDER)} AS eras"))
        .selectExpr(f"{ordered_map('study_scope', 'eras', 'study_scope')} AS scopes")
    )
    write_documents(document, folder, quoted(METRICS_FILE), "scopes")


def write_era_summary(summary: DataFrame, contrasts: DataFrame, folder: str) -> None:
    """Write the era comparison as one document, with a record per era and per contrast."""
    contrast_list = contrasts.selectExpr(ordered_list("struct(*)")).scalar()
    eras = summary.selectExpr(f"{ordered_list('struct(*)', _ERA_ORDER)} AS eras")
    write_documents(
        eras.withColumn("contrasts", contrast_list), folder, quoted(SUMMARY_FILE)
    )
