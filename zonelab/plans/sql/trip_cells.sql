-- Each trip with the grid cells of its two ends, taken from the coordinates as they are written.
-- uses: numbered_trips
SELECT *,
       round(pickup_lat::VARCHAR::DECIMAL(18, 15), 2)::DOUBLE AS origin_lat,
       round(pickup_lon::VARCHAR::DECIMAL(18, 15), 2)::DOUBLE AS origin_lon,
       round(dropoff_lat::VARCHAR::DECIMAL(18, 15), 2)::DOUBLE AS dest_lat,
       round(dropoff_lon::VARCHAR::DECIMAL(18, 15), 2)::DOUBLE AS dest_lon
FROM numbered_trips
