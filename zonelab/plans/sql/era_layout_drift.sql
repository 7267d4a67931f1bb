-- The drift between every two layouts of a scope and era.
-- uses: era_layouts
WITH gaps AS (
    SELECT study_scope, era, a.period AS period_a, b.period AS period_b, a.cluster_id,
           min(2 * 6371 * asin(sqrt(
               pow(sin(radians(b.centroid_lat - a.centroid_lat) / 2), 2)
               + cos(radians(a.centroid_lat)) * cos(radians(b.centroid_lat))
                 * pow(sin(radians(b.centroid_lon - a.centroid_lon) / 2), 2)))) AS km
    FROM era_layouts a JOIN era_layouts b USING (study_scope, era)
    GROUP BY ALL
)
SELECT study_scope, era, period_a, period_b,
       avg(avg(km)) OVER (PARTITION BY study_scope, era, list_sort([period_a, period_b]))
           AS drift_km
FROM gaps
GROUP BY study_scope, era, period_a, period_b
