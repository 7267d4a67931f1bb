-- For each trip and each layout, the nearest center and the kilometers to it.
-- uses: numbered_trips, trip_layouts
WITH wanted AS (
    SELECT *, unnest(['AM_PEAK', 'MIDDAY', 'PM_PEAK', 'NIGHT']) AS layout_period FROM numbered_trips
), distances AS (
    SELECT trip_no, layout_period, cluster_id,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(centroid_lat - pickup_lat) / 2), 2)
               + cos(radians(pickup_lat)) * cos(radians(centroid_lat))
                 * pow(sin(radians(centroid_lon - pickup_lon) / 2), 2))) AS km
    FROM wanted JOIN trip_layouts c ON c.time_period = layout_period
)
SELECT trip_no, layout_period, arg_min(cluster_id, (km, cluster_id)) AS cluster_id, min(km) AS km
FROM distances
GROUP BY ALL
