-- uses: harmonized_feeds, pickup_shapes, shape_centers
WITH zones AS (
    SELECT zone_id, count(*) AS shapes,
           weighted_avg(lat, area) AS lat, weighted_avg(lon, area) AS lon
    FROM shape_centers GROUP BY zone_id
), counts AS (
    SELECT era, period, zone_id, count(*) AS trips
    FROM harmonized_feeds WHERE era != 'yellow_2015' GROUP BY ALL
    UNION ALL
    SELECT 'yellow_2015', time_period, zone_id, count(DISTINCT trip_no)
    FROM pickup_shapes GROUP BY ALL
)
SELECT era, period, zone_id, shapes, lat, lon, trips FROM counts JOIN zones USING (zone_id)
