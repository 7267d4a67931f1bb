-- uses: demand_volatility, weighted_dispatch_gain
SELECT study_scope, era, period, moved_share, center_shift_km, gain_pct
FROM demand_volatility JOIN weighted_dispatch_gain USING (study_scope, era)
WHERE period_a = 'AM_PEAK' AND period_b = period
