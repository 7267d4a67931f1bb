-- The shapes that strictly contain each end of each trip, by a ray going north.
-- uses: numbered_trips, shape_edges
WITH ends AS (
    SELECT trip_no, unnest(['pickup', 'dropoff']) AS trip_end,
           unnest([pickup_lon, dropoff_lon]) AS x, unnest([pickup_lat, dropoff_lat]) AS y
    FROM numbered_trips
), spans AS (
    SELECT shape_no, zone_id, x1, y1, x2, y2,
           min(y1) OVER (PARTITION BY shape_no) AS south,
           max(y1) OVER (PARTITION BY shape_no) AS north,
           unnest(generate_series(floor(least(x1, x2) * 2000)::BIGINT,
                                  floor(greatest(x1, x2) * 2000)::BIGINT)) AS meridian
    FROM shape_edges
), sides AS (
    SELECT *, (x1 - x) * (y2 - y) - (x2 - x) * (y1 - y) AS side
    FROM ends JOIN spans ON meridian = floor(x * 2000) AND y BETWEEN south AND north
    WHERE x BETWEEN least(x1, x2) AND greatest(x1, x2)
)
SELECT trip_no, trip_end, shape_no, zone_id
FROM sides
GROUP BY ALL
HAVING count(*) FILTER ((x1 > x) != (x2 > x) AND side * (x2 - x1) < 0) % 2 = 1
   AND NOT bool_or(side = 0 AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
