-- uses: nearest_center
WITH pairs AS (
    SELECT time_period, static_id, adaptive_id, count(*) AS trips
    FROM nearest_center
    WHERE static_id IS NOT NULL AND adaptive_id IS NOT NULL
    GROUP BY ALL
), morning_zones AS (
    SELECT time_period, static_id, sum(trips) AS zone_trips, max(trips) AS kept_trips,
           first(adaptive_id ORDER BY trips DESC, adaptive_id) AS successor
    FROM pairs
    GROUP BY ALL
), periods AS (
    SELECT time_period, sum(kept_trips) / sum(zone_trips) AS kept_share
    FROM morning_zones
    GROUP BY ALL
)
SELECT time_period, static_id, adaptive_id, trips, trips / zone_trips AS zone_share,
       adaptive_id = successor AS is_successor, kept_share
FROM pairs JOIN morning_zones USING (time_period, static_id) JOIN periods USING (time_period)
