-- uses: trip_outcomes, numbered_trips, pickup_shapes, zone_level_trips
-- uses: zone_centroids, era_zone_period
WITH fates AS (
    SELECT era,
           CASE WHEN NOT in_era THEN 'filtered'
                WHEN zone_id IS NULL THEN 'no zone'
                WHEN zone_id IN (SELECT zone_id FROM zone_centroids) THEN 'counted'
                ELSE 'unknown zone' END AS fate
    FROM zone_level_trips
    UNION ALL
    SELECT 'yellow_2015', 'filtered' FROM trip_outcomes WHERE outcome != 'kept'
    UNION ALL
    SELECT 'yellow_2015', if(trip_no IN (SELECT trip_no FROM pickup_shapes), 'counted', 'no zone')
    FROM numbered_trips
), eras AS (
    SELECT unnest(['yellow_2015', 'green_2015', 'yellow_2024', 'fhvhv_2019', 'fhvhv_2024']) AS era
)
SELECT era, count(fate) AS source_rows,
       count(*) FILTER (fate = 'filtered') AS filtered_rows,
       count(*) FILTER (fate = 'no zone') AS no_zone_rows,
       count(*) FILTER (fate = 'unknown zone') AS unknown_zone_rows,
       count(*) FILTER (fate = 'counted') AS counted_rows,
       (SELECT coalesce(sum(trips), 0) FROM era_zone_period z WHERE z.era = eras.era)::BIGINT
           AS trips
FROM eras LEFT JOIN fates USING (era)
GROUP BY era
