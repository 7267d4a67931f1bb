-- The clean, labeled trips with their delivery, and a number that tells equal rows apart.
-- uses: trip_outcomes
SELECT row_number() OVER () AS trip_no, file_month, pickup_datetime, dropoff_datetime,
       pickup_latitude AS pickup_lat, pickup_longitude AS pickup_lon,
       dropoff_latitude AS dropoff_lat, dropoff_longitude AS dropoff_lon,
       trip_distance, fare_amount, passenger_count,
       hour(pickup_datetime) AS pickup_hour,
       dayofweek(pickup_datetime) + 1 AS pickup_dow,
       month(pickup_datetime) AS pickup_month,
       CASE WHEN pickup_hour BETWEEN 7 AND 9 THEN 'AM_PEAK'
            WHEN pickup_hour BETWEEN 10 AND 15 THEN 'MIDDAY'
            WHEN pickup_hour BETWEEN 16 AND 19 THEN 'PM_PEAK'
            ELSE 'NIGHT' END AS time_period,
       CASE WHEN pickup_dow IN (1, 7) THEN 'WEEKEND'
            WHEN pickup_dow IS NOT NULL THEN 'WEEKDAY' END AS day_type
FROM trip_outcomes
WHERE outcome = 'kept'
