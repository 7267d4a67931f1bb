"""End-to-end pipeline for the point-level study. Stages share data only via published tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.functions.labels import label_position
from zonelab.functions.nesting import ordered_list
from zonelab.operators.gain import with_report_summary
from zonelab.plans.demand_models import (
    PREDICTION_COLUMNS,
    IMPORTANCE_FILE,
    WEIGHTS_FILE,
    demand_model_comparison,
)
from zonelab.plans.exploration import demand_overview
from zonelab.plans.grid import heat_layers, od_matrix, zone_demand
from zonelab.plans.network import GRAPH_SIZE_FILE, HUBS_FILE, pagerank_hubs
from zonelab.plans.trip_clusters import SAMPLE_FOLDER, STATS_FOLDER
from zonelab.plans.trips import read_trips, trips_with_period
from zonelab.plans.zoning_study import run_zoning_study
from zonelab.runtime import materialize, resolve_output_folder, run_concurrently
from zonelab.sources.documents import write_report
from zonelab.sources.inputs import DataDirWithOutputs
from zonelab.sources.publications import HEAT_FOLDER, PERIOD_LAYOUT_FOLDER, ROUTING_FILE
from zonelab.sources.stages import run_if_outdated
from zonelab.sources.tables import attach_table
from zonelab.vocabulary import BASELINE_PERIOD, PERIODS

OVERVIEW_FILE = "demand_overview.json"
DRIFT_FILE = "zone_drift.json"
FINDINGS_FILE = "trip_study.json"
RECORDS_FOLDER = "stage_records"

_ZONE_METRICS = (
    "adaptive_km",
    "static_km",
    "reduction_pct",
    "headline_pct",
    "drift_km",
)


def publish_overview(
    spark: SparkSession, published: DataDirWithOutputs, folder: str
) -> DataFrame:
    """Write the exploratory report as a single JSON file, and return it as a DataFrame."""
    overview = materialize(demand_overview(spark, published))
    write_report(overview, folder, OVERVIEW_FILE)
    return overview


def publish_zones(
    spark: SparkSession, published: DataDirWithOutputs, folder: str
) -> DataFrame:
    """Fit and publish zones; return each period's centers, gain and drift from the baseline period.

    Saved layouts are not reused, since the trips may have been replaced after they were fitted.
    """
    trips_dir = f"{published.output_dir}/trips_with_period"
    study = run_zoning_study(spark, trips_dir, folder, reuse=False)
    drift = materialize(study.drift_report())
    write_report(drift, folder, DRIFT_FILE)

    center_expr = (
        "struct(centroid_lat AS lat, centroid_lon AS lon, trip_count AS trips)"
    )
    layouts = study.centers.groupBy("time_period").agg(
        F.expr(f"{ordered_list(center_expr, 'cluster_id')} AS centers")
    )
    baseline_drift = drift.where(F.col("period_b") == BASELINE_PERIOD)
    return (
        with_report_summary(
            study.gain.withColumn("static_baseline", F.lit(BASELINE_PERIOD))
        )
        .join(layouts, "time_period")
        .join(
            baseline_drift.withColumnRenamed("period_a", "time_period"),
            "time_period",
            "left",
        )
        .select("time_period", "n", "centers", *_ZONE_METRICS)
    )


STAGES = {
    "trips": trips_with_period,
    "overview": publish_overview,
    "heat": heat_layers,
    "demand": zone_demand,
    "routes": od_matrix,
    "zones": publish_zones,
    "hubs": pagerank_hubs,
    "models": demand_model_comparison,
}

_TRIPS = "trips_with_period"
_ZONE_FOLDERS = (STATS_FOLDER, SAMPLE_FOLDER, PERIOD_LAYOUT_FOLDER)

# Each stage's published input table (None for the raw feed) and all of its output paths.
_STAGE_PATHS = {
    "trips": (None, ["cleaned_trips", _TRIPS]),
    "overview": (_TRIPS, [OVERVIEW_FILE]),
    "heat": (_TRIPS, [HEAT_FOLDER]),
    "demand": (_TRIPS, ["zone_demand"]),
    "routes": (_TRIPS, ["od_matrix"]),
    "zones": (_TRIPS, [*_ZONE_FOLDERS, ROUTING_FILE, DRIFT_FILE]),
    "hubs": ("od_matrix", [HUBS_FILE, GRAPH_SIZE_FILE]),
    "models": (
        "zone_demand",
        [WEIGHTS_FILE, IMPORTANCE_FILE, *(f"models/{m}" for m in PREDICTION_COLUMNS)],
    ),
}

# Stages that publish a table and return either it or the labeled trips. The other stages return
# small results, which are stored with their run records.
_STAGE_TABLES = {
    "trips": "cleaned_trips",
    "demand": "zone_demand",
    "routes": "od_matrix",
}

# Once the trips are published, these stage chains are independent and can run concurrently.
_STAGE_CHAINS = (
    ("demand", "models"),
    ("zones",),
    ("routes", "hubs"),
    ("overview", "heat"),
)


def trip_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Run the point-level study from raw trips to zones, hubs and models, or a single stage.

    The stages are trips, overview, heat, demand, routes, zones, hubs and models. Only the first
    reads the feed; the others read the tables published under ``output_dir``. Unless ``force`` is
    set, a stage is skipped if its input files and outputs are unchanged since it last completed.
    A rerun therefore covers only stages affected by an interruption, new data or a missing output.

    Returns one row of findings per period, or the stage's own result if ``stage`` is given.
    """
    folder = resolve_output_folder(spark, output_dir)
    published = DataDirWithOutputs(data_dir, folder)

    def run_stages(*names: str) -> dict[str, DataFrame]:
        return {name: _refresh_stage(spark, name, published, force) for name in names}

    if stage is not None:
        if stage not in STAGES:
            raise ValueError(
                f"The stages are {', '.join(STAGES)}; there is no {stage!r}"
            )
        return run_stages(stage)[stage]

    results = run_stages("trips")
    for chain_results in run_concurrently(
        spark, *(partial(run_stages, *chain) for chain in _STAGE_CHAINS)
    ):
        results |= chain_results
    findings = materialize(_build_findings(results, published))
    write_report(
        findings, folder, FINDINGS_FILE, label_position("time_period", PERIODS)
    )
    return findings


def _refresh_stage(
    spark: SparkSession, name: str, published: DataDirWithOutputs, force: bool
) -> DataFrame:
    folder, (input_table, outputs) = published.output_dir, _STAGE_PATHS[name]

    def run_stage(record_path: str) -> None:
        result = STAGES[name](spark, published, folder)
        if name not in _STAGE_TABLES:
            result.write.parquet(record_path)

    input_paths = [
        f"{folder}/{input_table}" if input_table else f"{published}/raw_trips.parquet"
    ]
    output_paths = [f"{folder}/{output}" for output in outputs]
    records_dir = f"{folder}/{RECORDS_FOLDER}/{name}"
    last_run = run_if_outdated(
        spark, records_dir, input_paths, output_paths, run_stage, force=force
    )
    if name not in _STAGE_TABLES:
        return spark.read.parquet(last_run.path)
    # Register the table again: a skipped stage may have run in a session whose catalog is gone.
    attach_table(spark, folder, _STAGE_TABLES[name])
    return (
        read_trips(spark, published)
        if name == "trips"
        else published.read(spark, _STAGE_TABLES[name])
    )


def _build_findings(
    results: dict[str, DataFrame], published: DataDirWithOutputs
) -> DataFrame:
    zones = results["zones"]

    def count_rows(table: str) -> Column:
        return published.read(zones.sparkSession, table).selectExpr("count(*)").scalar()

    def to_struct_array(df: DataFrame, *sort_keys: str) -> Column:
        return df.selectExpr(ordered_list("struct(*)", *sort_keys)).scalar()

    cell_counts = results["heat"].groupBy("time_period").count()
    return zones.join(cell_counts, "time_period", "left").select(
        "time_period",
        "n",
        F.zeroifnull("count").alias("heat_cells"),
        "centers",
        *_ZONE_METRICS,
        count_rows("zone_demand").alias("demand_rows"),
        count_rows("od_matrix").alias("od_rows"),
        to_struct_array(results["hubs"], "-pagerank").alias("hubs"),
        to_struct_array(results["models"].where("total_rows > 0")).alias("models"),
    )
