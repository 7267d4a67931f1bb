-- uses: pickup_shapes, trip_layouts, trip_dispatch_distances
SELECT m.time_period, count(*) AS n,
       avg(2 * 6371 * asin(sqrt(
           pow(sin(radians(lat - m.pickup_lat) / 2), 2)
           + cos(radians(m.pickup_lat)) * cos(radians(lat))
             * pow(sin(radians(lon - m.pickup_lon) / 2), 2)))) AS snap_km,
       avg(adaptive_km) AS point_km,
       avg((SELECT min(2 * 6371 * asin(sqrt(
                pow(sin(radians(centroid_lat - lat) / 2), 2)
                + cos(radians(lat)) * cos(radians(centroid_lat))
                  * pow(sin(radians(centroid_lon - lon) / 2), 2))))
            FROM trip_layouts c WHERE c.time_period = m.time_period)) AS snapped_km
FROM pickup_shapes m JOIN trip_dispatch_distances USING (trip_no)
GROUP BY m.time_period
