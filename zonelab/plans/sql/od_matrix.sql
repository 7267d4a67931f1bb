-- uses: route_volumes
SELECT * FROM route_volumes WHERE trip_volume >= 20
