-- uses: pickup_shapes
SELECT pickup_datetime, pickup_lat, pickup_lon, zone_id, zone_name, borough FROM pickup_shapes
