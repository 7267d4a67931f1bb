"""Registry of jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from zonelab.plans import (
    demand_models,
    dispatch,
    era_reports,
    era_study,
    era_tables,
    exploration,
    grid,
    loading,
    network,
    rebuilding,
    saved_plans,
    trip_clusters,
    trip_study,
    trips,
    upserts,
    zoning_study,
)
from zonelab.streaming import demand as live_demand
from zonelab.streaming import dispatch as live_dispatch

_JOBS = (
    trips.trips_with_period,
    trips.cleaning_audit,
    trips.preview_trips,
    trips.sample_seeded,
    trips.sample_capped,
    trips.cluster_backdrop,
    exploration.trip_profile,
    exploration.distance_histogram,
    exploration.demand_overview,
    exploration.period_summary,
    exploration.dataset_totals,
    exploration.approx_trip_quantiles,
    grid.zone_demand,
    grid.od_matrix,
    grid.heat_layers,
    grid.approx_distinct_routes,
    grid.approx_heavy_routes,
    dispatch.nearest_center,
    dispatch.dispatch_gain_report,
    dispatch.sampled_dispatch_gain,
    dispatch.baseline_choice,
    dispatch.daily_dispatch_gain,
    dispatch.zone_dispatch_gain,
    dispatch.zone_handover,
    dispatch.dispatch_zone_balance,
    dispatch.zone_snap_error,
    trip_clusters.standardize_pickups,
    trip_clusters.cluster_stats,
    trip_clusters.layout_silhouette,
    trip_clusters.refine_trip_layouts,
    trip_clusters.holdout_zoning_gain,
    zoning_study.temporal_zoning,
    zoning_study.temporal_zoning_sweep,
    zoning_study.temporal_zoning_drift,
    saved_plans.flatten_layout_documents,
    saved_plans.pending_layouts,
    saved_plans.zone_drift_report,
    saved_plans.score_saved_plans,
    network.od_graph_nodes,
    network.pagerank_hubs,
    network.cell_pagerank,
    network.pagerank_by_period,
    network.zone_pagerank_by_era,
    demand_models.demand_linear,
    demand_models.demand_linear_onehot,
    demand_models.demand_boosted,
    demand_models.demand_model_comparison,
    demand_models.demand_model_evaluation,
    demand_models.saved_model_forecast,
    demand_models.predict_demand,
    demand_models.linear_weights,
    demand_models.feature_importance,
    demand_models.demand_forecast_ahead,
    demand_models.demand_baseline_scores,
    trip_study.trip_study_run,
    era_tables.zone_centroids,
    era_tables.points_to_zones,
    era_tables.harmonized_feeds,
    era_tables.era_zone_period,
    era_tables.era_csv_export,
    era_tables.merged_zone_demand,
    era_tables.zone_flows,
    era_tables.borough_share_by_era,
    era_tables.feed_reconciliation,
    era_reports.demand_dispersion,
    era_reports.demand_volatility,
    era_reports.zone_totals,
    era_reports.zone_share_shift,
    era_reports.cluster_mass,
    era_reports.era_map_layers,
    era_reports.weighted_dispatch_gain,
    era_reports.gain_vs_dispersion,
    era_reports.gain_vs_volatility,
    era_reports.era_drift_matrix,
    era_reports.era_metrics,
    era_reports.era_summary,
    era_reports.era_contrasts,
    era_study.era_study,
    era_study.refine_zone_layouts,
    era_study.weighted_kmeans_restarts,
    era_study.gain_by_zone_count,
    era_study.era_comparison_run,
    loading.delivery_type_audit,
    loading.load_feeds,
    loading.rejected_zone_ids,
    rebuilding.republish_tables,
    rebuilding.table_changes,
    upserts.zone_demand_upsert,
    upserts.era_backfill_upsert,
    live_demand.stream_trip_ingest,
    live_demand.stream_heat_cells,
    live_demand.stream_hourly_zone_demand,
    live_demand.stream_era_zone_period,
    live_dispatch.stream_dispatch_gain,
    live_dispatch.stream_layout_refit,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
