-- uses: numbered_trips, period_scales, trip_layouts
WITH RECURSIVE steps AS (
    SELECT 0 AS step, *, 0::BIGINT AS trip_count
    FROM trip_layouts SEMI JOIN period_scales USING (time_period)
    UNION ALL
    SELECT step + 1, time_period, cluster_id, coalesce(avg(pickup_lat), centroid_lat),
           coalesce(avg(pickup_lon), centroid_lon), count(trip_no)
    FROM steps
    LEFT JOIN (
        SELECT trip_no, time_period, pickup_lat, pickup_lon,
               arg_min(cluster_id, (pow((pickup_lat - centroid_lat) * lat_scale, 2)
                                    + pow((pickup_lon - centroid_lon) * lon_scale, 2),
                                    cluster_id)) AS cluster_id
        FROM numbered_trips JOIN period_scales USING (time_period) JOIN steps USING (time_period)
        GROUP BY ALL
    ) USING (time_period, cluster_id)
    WHERE step < 30
    GROUP BY step, time_period, cluster_id, centroid_lat, centroid_lon
)
SELECT * EXCLUDE (step) FROM steps WHERE step = 30
