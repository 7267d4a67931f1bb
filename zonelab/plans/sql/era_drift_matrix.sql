-- uses: era_layouts, era_layout_drift
SELECT study_scope, era, period_a AS period,
       max(drift_km) FILTER (period_b = 'AM_PEAK') AS am_peak_km,
       max(drift_km) FILTER (period_b = 'MIDDAY') AS midday_km,
       max(drift_km) FILTER (period_b = 'PM_PEAK') AS pm_peak_km,
       max(drift_km) FILTER (period_b = 'NIGHT') AS night_km
FROM (SELECT DISTINCT study_scope, era,
             unnest(['AM_PEAK', 'MIDDAY', 'PM_PEAK', 'NIGHT']) AS period_a
      FROM era_layouts)
LEFT JOIN era_layout_drift USING (study_scope, era, period_a)
GROUP BY ALL
