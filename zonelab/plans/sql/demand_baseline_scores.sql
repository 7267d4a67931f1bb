-- uses: zone_demand
WITH history AS (
    SELECT * FROM zone_demand WHERE pickup_month <= 9
), means AS (
    SELECT lat_bucket, lon_bucket, pickup_hour, avg(trip_count) AS mean FROM history GROUP BY ALL
), errors AS (
    SELECT pickup_month, trip_count,
           coalesce(mean, (SELECT avg(trip_count) FROM history)) - trip_count AS miss
    FROM zone_demand LEFT JOIN means USING (lat_bucket, lon_bucket, pickup_hour)
    WHERE pickup_month > 9 AND miss IS NOT NULL
)
SELECT pickup_month, count(*) AS n,
       1 - avg(miss * miss) / nullif(var_pop(trip_count), 0) AS r2_score,
       avg(abs(miss)) AS mean_absolute_error, avg(miss * miss) AS mean_squared_error
FROM errors
GROUP BY pickup_month
