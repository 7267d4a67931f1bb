-- uses: demand_dispersion, weighted_dispatch_gain
SELECT study_scope, era, period, mean_radius_km, gain_pct
FROM demand_dispersion JOIN weighted_dispatch_gain USING (study_scope, era, period)
