-- uses: demand_dispersion, era_layout_drift, weighted_dispatch_gain
SELECT *
FROM (SELECT study_scope, era, sum(trips)::BIGINT AS trips,
             weighted_avg(manhattan_share, trips) AS manhattan_share,
             avg(mean_radius_km) AS mean_radius_km
      FROM demand_dispersion GROUP BY ALL)
LEFT JOIN (SELECT study_scope, era, avg(drift_km) AS avg_drift_km
           FROM era_layout_drift WHERE period_a != period_b GROUP BY ALL) USING (study_scope, era)
LEFT JOIN (SELECT study_scope, era, avg(gain_pct) AS avg_gain_pct
           FROM weighted_dispatch_gain GROUP BY ALL) USING (study_scope, era)
