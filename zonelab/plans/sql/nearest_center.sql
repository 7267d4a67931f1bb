-- uses: trip_dispatch_distances
SELECT pickup_datetime, pickup_lat, pickup_lon, time_period,
       adaptive_id, adaptive_km, static_id, static_km
FROM trip_dispatch_distances
