-- uses: numbered_trips, trip_layout_distances
WITH means AS (
    SELECT time_period, layout_period, count(*) AS n, avg(km) AS mean_km
    FROM numbered_trips JOIN trip_layout_distances USING (trip_no) GROUP BY ALL
), all_day AS (
    SELECT layout_period, avg(km) AS all_day_km,
           row_number() OVER (ORDER BY round(avg(km), 10), layout_period) = 1 AS is_best
    FROM trip_layout_distances GROUP BY layout_period
)
SELECT * FROM means JOIN all_day USING (layout_period)
