-- uses: scoped_demand, era_layouts
WITH RECURSIVE points AS MATERIALIZED (
    SELECT study_scope, era, period, point_no, trips,
           (lon + 73.95) * 111.32 * cos(radians(40.75)) AS px, (lat - 40.75) * 110.57 AS py
    FROM scoped_demand
), steps AS (
    SELECT 0 AS step, study_scope, era, period, cluster_id,
           (centroid_lon + 73.95) * 111.32 * cos(radians(40.75)) AS x,
           (centroid_lat - 40.75) * 110.57 AS y,
           0::BIGINT AS trip_count, 0::DOUBLE AS inertia, false AS settled
    FROM era_layouts SEMI JOIN points USING (study_scope, era, period)
    UNION ALL
    SELECT step + 1, study_scope, era, period, cluster_id, new_x, new_y, weight,
           greatest(squares - weight * (pow(new_x - x, 2) + pow(new_y - y, 2)), 0),
           step = 79 OR bool_and(abs(new_x - x) <= 1e-8 + 1e-5 * abs(x)
                                 AND abs(new_y - y) <= 1e-8 + 1e-5 * abs(y))
                        OVER (PARTITION BY study_scope, era, period)
    FROM (
        SELECT step, study_scope, era, period, cluster_id, x, y,
               coalesce(sum(trips * px) / sum(trips), x) AS new_x,
               coalesce(sum(trips * py) / sum(trips), y) AS new_y,
               coalesce(sum(trips), 0) AS weight,
               coalesce(sum(trips * (pow(px - x, 2) + pow(py - y, 2))), 0) AS squares
        FROM steps
        LEFT JOIN (
            SELECT points.*,
                   arg_min(cluster_id, (pow(px - x, 2) + pow(py - y, 2), cluster_id)) AS cluster_id
            FROM points JOIN steps USING (study_scope, era, period)
            GROUP BY ALL
        ) USING (study_scope, era, period, cluster_id)
        WHERE NOT settled
        GROUP BY step, study_scope, era, period, cluster_id, x, y
    )
)
SELECT study_scope, era, period, cluster_id, y / 110.57 + 40.75 AS centroid_lat,
       x / (111.32 * cos(radians(40.75))) - 73.95 AS centroid_lon,
       trip_count, round(inertia, 6) AS inertia
FROM steps
WHERE settled
