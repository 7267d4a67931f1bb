-- uses: era_metrics
SELECT city.* EXCLUDE (study_scope), central.avg_gain_pct AS manhattan_gain_pct
FROM era_metrics city
LEFT JOIN era_metrics central ON central.era = city.era AND central.study_scope = 'manhattan'
WHERE city.study_scope = 'all'
