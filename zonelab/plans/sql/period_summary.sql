-- uses: numbered_trips
SELECT time_period, count(*) AS trips, avg(trip_distance) AS avg_dist,
       avg(fare_amount) AS avg_fare, stddev_samp(fare_amount) AS fare_std,
       1.609344 * sum(trip_distance) / nullif(sum(2 * 6371 * asin(sqrt(
           pow(sin(radians(dropoff_lat - pickup_lat) / 2), 2)
           + cos(radians(pickup_lat)) * cos(radians(dropoff_lat))
             * pow(sin(radians(dropoff_lon - pickup_lon) / 2), 2)))), 0) AS detour
FROM numbered_trips
GROUP BY time_period
