-- uses: scoped_demand, era_layouts
WITH assigned AS (
    SELECT study_scope, era, period, point_no, trips,
           arg_min(cluster_id, (pow((lat - centroid_lat) * 110.57, 2)
                                + pow((lon - centroid_lon) * 111.32 * cos(radians(40.75)), 2),
                                cluster_id)) AS cluster_id
    FROM scoped_demand JOIN era_layouts USING (study_scope, era, period)
    GROUP BY ALL
)
SELECT era_layouts.*, count(point_no) AS points, coalesce(sum(trips), 0)::BIGINT AS trip_count
FROM era_layouts LEFT JOIN assigned USING (study_scope, era, period, cluster_id)
GROUP BY ALL
