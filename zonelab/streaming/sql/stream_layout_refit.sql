-- uses: numbered_trips, trip_layouts
WITH RECURSIVE pickups AS MATERIALIZED (
    SELECT trip_no, time_period, pickup_lat, pickup_lon,
           dense_rank() OVER (ORDER BY file_month) - 1 AS step
    FROM numbered_trips
), steps AS (
    SELECT 0 AS step, *, 0::BIGINT AS trip_count FROM trip_layouts
    UNION ALL
    SELECT step + 1, time_period, cluster_id,
           coalesce((trip_count * centroid_lat + sum(pickup_lat)) / (trip_count + count(trip_no)),
                    centroid_lat),
           coalesce((trip_count * centroid_lon + sum(pickup_lon)) / (trip_count + count(trip_no)),
                    centroid_lon),
           trip_count + count(trip_no)
    FROM steps
    LEFT JOIN (
        SELECT trip_no, time_period, pickup_lat, pickup_lon,
               arg_min(cluster_id,
                       (pow((pickup_lat - centroid_lat) * 110.57, 2)
                        + pow((pickup_lon - centroid_lon) * 111.32 * cos(radians(40.75)), 2),
                        cluster_id)) AS cluster_id
        FROM pickups JOIN steps USING (step, time_period)
        GROUP BY ALL
    ) USING (time_period, cluster_id)
    WHERE step IN (SELECT step FROM pickups)
    GROUP BY step, time_period, cluster_id, centroid_lat, centroid_lon, trip_count
)
SELECT * EXCLUDE (step) FROM steps QUALIFY step = max(step) OVER ()
