-- uses: zone_centroids
SELECT pulocationid AS zone_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips
FROM fhvhv_2024
WHERE year(pickup_datetime) = 2024 AND pulocationid IN (SELECT zone_id FROM zone_centroids)
GROUP BY ALL
