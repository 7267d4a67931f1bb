-- uses: numbered_trips
SELECT coalesce(time_period, 'ALL') AS time_period, count(*) AS trips,
       count(*) / (SELECT count(*) FROM numbered_trips) AS share,
       avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare
FROM numbered_trips
GROUP BY ROLLUP (time_period)
HAVING count(*) > 0
