-- uses: pickup_shapes, zone_level_trips
SELECT 'yellow_2015' AS era, pickup_datetime, time_period AS period, zone_id FROM pickup_shapes
UNION ALL
SELECT era, pickup_datetime,
       CASE WHEN hour(pickup_datetime) BETWEEN 7 AND 9 THEN 'AM_PEAK'
            WHEN hour(pickup_datetime) BETWEEN 10 AND 15 THEN 'MIDDAY'
            WHEN hour(pickup_datetime) BETWEEN 16 AND 19 THEN 'PM_PEAK'
            ELSE 'NIGHT' END,
       zone_id
FROM zone_level_trips
WHERE in_era AND has_pickup
