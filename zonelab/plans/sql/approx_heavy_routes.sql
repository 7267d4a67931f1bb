-- uses: route_volumes
SELECT * RENAME (trip_volume AS estimated_trips), (sum(trip_volume) OVER ())::BIGINT AS total_trips
FROM route_volumes
QUALIFY trip_volume >= 0.001 * total_trips
