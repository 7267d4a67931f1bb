-- uses: saved_sites
WITH gaps AS (
    SELECT plan_id, a.time_period AS period_a, b.time_period AS period_b, a.entry_no,
           min(2 * 6371 * asin(sqrt(
               pow(sin(radians(b.centroid_lat - a.centroid_lat) / 2), 2)
               + cos(radians(a.centroid_lat)) * cos(radians(b.centroid_lat))
                 * pow(sin(radians(b.centroid_lon - a.centroid_lon) / 2), 2)))) AS km
    FROM saved_sites a JOIN saved_sites b USING (plan_id)
    GROUP BY ALL
), drifts AS (
    SELECT plan_id, period_a, period_b,
           round(avg(avg(km)) OVER (PARTITION BY plan_id, list_sort([period_a, period_b])), 3)
               AS drift_km,
           list_position(['AM_PEAK', 'PM_PEAK', 'MIDDAY', 'NIGHT'], period_a) AS a,
           list_position(['AM_PEAK', 'PM_PEAK', 'MIDDAY', 'NIGHT'], period_b) AS b
    FROM gaps
    GROUP BY plan_id, period_a, period_b
)
SELECT * EXCLUDE (a, b),
       a < b AND row_number() OVER (PARTITION BY plan_id, a < b ORDER BY drift_km DESC, a, b) = 1
           AS is_largest
FROM drifts
