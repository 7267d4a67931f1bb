-- uses: era_zone_period, contrast_ends
WITH zones AS (
    SELECT contrast, zone_id, sum(if(era = from_era, trips, 0))::BIGINT AS from_trips,
           sum(if(era = to_era, trips, 0))::BIGINT AS to_trips
    FROM era_zone_period JOIN contrast_ends ON era IN (from_era, to_era) AND contrast != 'scope'
    GROUP BY ALL
), totals AS (
    SELECT contrast, sum(from_trips) AS from_total, sum(to_trips) AS to_total
    FROM zones GROUP BY contrast
)
SELECT zones.*, from_trips / from_total AS from_share, to_trips / to_total AS to_share,
       to_share - from_share AS share_change
FROM zones JOIN totals USING (contrast)
WHERE from_total > 0 AND to_total > 0
