-- Trips between named cells, per period and, under a null period, all day.
-- uses: trip_cells
SELECT time_period, src, dst, count(*) AS weight
FROM (SELECT time_period, printf('%g,%g', origin_lat, origin_lon) AS src,
             printf('%g,%g', dest_lat, dest_lon) AS dst
      FROM trip_cells)
GROUP BY ROLLUP (time_period), src, dst
