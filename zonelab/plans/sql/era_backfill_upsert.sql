-- uses: era_zone_period, zone_centroids
WITH late AS (
    SELECT 'fhvhv_2019' AS era,
           CASE WHEN hour(pickup_datetime) BETWEEN 7 AND 9 THEN 'AM_PEAK'
                WHEN hour(pickup_datetime) BETWEEN 10 AND 15 THEN 'MIDDAY'
                WHEN hour(pickup_datetime) BETWEEN 16 AND 19 THEN 'PM_PEAK'
                ELSE 'NIGHT' END AS period,
           zone_centroids.*
    FROM fhvhv_2019_later JOIN zone_centroids ON zone_id = pulocationid
    WHERE year(pickup_datetime) = 2019
)
SELECT era, period, zone_id, zone_name, borough, lat, lon,
       sum(trips)::BIGINT AS trips, sum(trips - added)::BIGINT AS trips_before
FROM (SELECT *, 0 AS added FROM era_zone_period UNION ALL SELECT *, 0, 1 FROM late)
GROUP BY ALL
