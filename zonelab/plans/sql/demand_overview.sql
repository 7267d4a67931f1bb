-- uses: numbered_trips
SELECT 'period' AS breakdown, time_period AS bucket, count(*) AS trips,
       round(avg(trip_distance), 2) AS avg_dist, round(avg(fare_amount), 2) AS avg_fare,
       round(stddev_samp(fare_amount), 2) AS fare_std
FROM numbered_trips
GROUP BY time_period
UNION ALL BY NAME
SELECT breakdown, coalesce(bucket, 'unknown') AS bucket, count(*) AS trips
FROM (SELECT unnest(['hour', 'weekday', 'month']) AS breakdown,
             unnest([pickup_hour::VARCHAR, strftime(pickup_datetime, '%a'), pickup_month::VARCHAR])
                 AS bucket
      FROM numbered_trips)
GROUP BY ALL
