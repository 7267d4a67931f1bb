-- uses: era_zone_period
SELECT era, round(100 * sum(if(borough = 'Manhattan', trips, 0)) / sum(trips), 1) AS manhattan_pct,
       sum(trips)::BIGINT AS trips, count(DISTINCT zone_id) AS zones
FROM era_zone_period
GROUP BY era
