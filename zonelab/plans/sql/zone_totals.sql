-- uses: era_zone_period
SELECT *, sqrt(trips / max(trips) OVER (PARTITION BY era)) AS relative_size
FROM (SELECT era, lat, lon, sum(trips)::BIGINT AS trips FROM era_zone_period GROUP BY ALL)
