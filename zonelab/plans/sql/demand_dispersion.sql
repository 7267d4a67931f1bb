-- uses: scoped_demand
WITH totals AS (
    SELECT study_scope, era, period, count(*) AS points, sum(trips)::BIGINT AS total,
           weighted_avg(lat, trips) AS center_lat, weighted_avg(lon, trips) AS center_lon
    FROM scoped_demand GROUP BY ALL
)
SELECT study_scope, era, period, points, total AS trips,
       sum(if(borough = 'Manhattan', trips, 0)) / total AS manhattan_share,
       if(points > 1, -sum(trips / total * ln(trips / total + 1e-12)) / ln(points), 0) AS entropy,
       center_lat, center_lon,
       weighted_avg(2 * 6371 * asin(sqrt(
           pow(sin(radians(center_lat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(center_lat))
             * pow(sin(radians(center_lon - lon) / 2), 2))), trips) AS mean_radius_km
FROM scoped_demand JOIN totals USING (study_scope, era, period)
GROUP BY study_scope, era, period, points, total, center_lat, center_lon
