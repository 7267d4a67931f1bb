-- uses: numbered_trips
WITH names AS (
    SELECT unnest(['pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude',
                   'trip_distance', 'fare_amount', 'passenger_count', 'pickup_hour', 'pickup_dow'])
               AS column_name,
           unnest(range(9)) AS place
), cells AS (
    SELECT unnest([pickup_lon, pickup_lat, dropoff_lon, dropoff_lat,
                   trip_distance, fare_amount, passenger_count, pickup_hour, pickup_dow]) AS value,
           unnest(range(9)) AS place
    FROM numbered_trips
)
SELECT column_name, count(value) AS n, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM names LEFT JOIN cells USING (place)
GROUP BY column_name
