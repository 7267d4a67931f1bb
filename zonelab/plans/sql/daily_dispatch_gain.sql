-- uses: trip_dispatch_distances
SELECT *,
       CASE WHEN static_km = 0 THEN 0 * adaptive_km
            ELSE 100 * (static_km - adaptive_km) / static_km END AS reduction_pct
FROM (SELECT pickup_datetime::DATE AS pickup_date, time_period, day_type, count(*) AS n,
             avg(adaptive_km) AS adaptive_km, avg(static_km) AS static_km
      FROM trip_dispatch_distances WHERE pickup_datetime IS NOT NULL GROUP BY ALL)
