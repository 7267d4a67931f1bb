-- uses: trip_cells
SELECT time_period, origin_lat AS lat, origin_lon AS lon, count(*) AS trips,
       max(count(*)) OVER (PARTITION BY time_period) AS max_trips
FROM trip_cells
GROUP BY time_period, origin_lat, origin_lon
HAVING count(*) >= 10
