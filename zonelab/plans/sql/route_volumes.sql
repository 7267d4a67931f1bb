-- Trips between every two cells.
-- uses: trip_cells
SELECT origin_lat, origin_lon, dest_lat, dest_lon, count(*) AS trip_volume
FROM trip_cells
GROUP BY ALL
