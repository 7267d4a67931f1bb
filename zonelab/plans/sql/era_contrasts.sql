-- uses: era_metrics, contrast_ends
SELECT contrast, from_era, to_era, a.avg_gain_pct AS from_gain_pct, b.avg_gain_pct AS to_gain_pct,
       a.mean_radius_km AS from_radius_km, b.mean_radius_km AS to_radius_km
FROM contrast_ends
JOIN era_metrics a ON a.era = from_era AND a.study_scope = 'all'
JOIN era_metrics b ON b.era = to_era AND b.study_scope = to_scope
