-- uses: trip_dispatch_distances, pickup_shapes
SELECT *,
       CASE WHEN static_km = 0 THEN 0 * adaptive_km
            ELSE 100 * (static_km - adaptive_km) / static_km END AS reduction_pct
FROM (SELECT zone_id, time_period, count(*) AS n,
             avg(adaptive_km) AS adaptive_km, avg(static_km) AS static_km
      FROM trip_dispatch_distances
      JOIN (SELECT DISTINCT trip_no, zone_id FROM pickup_shapes) USING (trip_no)
      GROUP BY ALL)
