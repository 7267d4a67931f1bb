-- uses: trip_cells
SELECT origin_lat AS lat_bucket, origin_lon AS lon_bucket, pickup_hour, pickup_dow, pickup_month,
       count(*) AS trip_count, max(file_month) AS last_file_month
FROM trip_cells
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
