-- The mean of each period's pickups, and the inverse of their deviation, or 0 if they have none.
-- uses: numbered_trips
SELECT time_period, avg(pickup_lat) AS mean_lat, avg(pickup_lon) AS mean_lon,
       if(count(DISTINCT pickup_lat) > 1, 1 / stddev_samp(pickup_lat), 0) AS lat_scale,
       if(count(DISTINCT pickup_lon) > 1, 1 / stddev_samp(pickup_lon), 0) AS lon_scale
FROM numbered_trips
GROUP BY time_period
