-- uses: scoped_demand, era_layouts
WITH distances AS (
    SELECT study_scope, era, p.period, point_no, trips, c.period AS layout_period,
           min(2 * 6371 * asin(sqrt(
               pow(sin(radians(centroid_lat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(centroid_lat))
                 * pow(sin(radians(centroid_lon - lon) / 2), 2)))) AS km
    FROM scoped_demand p JOIN era_layouts c USING (study_scope, era)
    GROUP BY ALL
), means AS (
    SELECT study_scope, era, period, layout_period, sum(trips)::BIGINT AS total,
           if(weighted_avg(km, trips) < 1e-6, 0, weighted_avg(km, trips)) AS km
    FROM distances GROUP BY ALL
)
SELECT study_scope, era, period, own.total AS trips, own.km AS adaptive_km, fixed.km AS static_km,
       if(static_km = 0, 0, 100 * (static_km - adaptive_km) / static_km) AS gain_pct
FROM means own JOIN means fixed USING (study_scope, era, period)
WHERE own.layout_period = period AND fixed.layout_period = 'AM_PEAK'
