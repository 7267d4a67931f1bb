-- uses: trip_end_shapes, zone_level_trips, zone_centroids
WITH flows AS (
    SELECT era, zone_id AS origin_zone, dest_zone, count(*) AS trips
    FROM zone_level_trips WHERE in_era GROUP BY ALL
    UNION ALL
    SELECT 'yellow_2015', a.zone_id, b.zone_id, count(DISTINCT trip_no)
    FROM trip_end_shapes a JOIN trip_end_shapes b USING (trip_no)
    WHERE a.trip_end = 'pickup' AND b.trip_end = 'dropoff'
    GROUP BY ALL
)
SELECT * FROM flows
WHERE origin_zone IN (SELECT zone_id FROM zone_centroids)
  AND dest_zone IN (SELECT zone_id FROM zone_centroids)
