-- uses: trip_dispatch_distances
WITH means AS (
    SELECT time_period,
           list_position(['AM_PEAK', 'PM_PEAK', 'MIDDAY', 'NIGHT'], time_period)::BIGINT
               AS period_order,
           count(*) AS n, avg(adaptive_km) AS adaptive_km, avg(static_km) AS static_km
    FROM trip_dispatch_distances GROUP BY ALL
)
SELECT *,
       CASE WHEN static_km = 0 THEN 0 * adaptive_km
            ELSE 100 * (static_km - adaptive_km) / static_km END AS reduction_pct,
       avg(if(time_period != 'AM_PEAK', reduction_pct, NULL)) OVER () AS headline_pct
FROM means
