-- Rank that reaches a dead end is spread like the restarts, so it only scales the solution.
-- uses: zone_flows
WITH RECURSIVE shares AS MATERIALIZED (
    SELECT *, trips / sum(trips) OVER (PARTITION BY era, origin_zone) AS share FROM zone_flows
), visits AS (
    SELECT DISTINCT 0 AS step, era, unnest([origin_zone, dest_zone]) AS zone_id, 1::DOUBLE AS mass
    FROM zone_flows
    UNION ALL
    SELECT step + 1, v.era, dest_zone, sum(0.85 * share * mass)
    FROM visits v JOIN shares s ON s.era = v.era AND origin_zone = zone_id
    WHERE step < 200
    GROUP BY ALL
)
SELECT era, zone_id, sum(mass) / sum(sum(mass)) OVER (PARTITION BY era) AS pagerank
FROM visits
GROUP BY era, zone_id
