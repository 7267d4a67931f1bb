-- The share that moves is whatever the two periods do not have in common.
-- uses: scoped_demand, demand_dispersion
WITH shares AS (
    SELECT study_scope, era, period, zone_id, sum(z.trips / d.trips) AS share
    FROM scoped_demand z JOIN demand_dispersion d USING (study_scope, era, period) GROUP BY ALL
), common AS (
    SELECT study_scope, era, a.period AS period_a, b.period AS period_b,
           sum(least(a.share, b.share)) AS kept
    FROM shares a JOIN shares b USING (study_scope, era, zone_id) GROUP BY ALL
), shifts AS (
    SELECT study_scope, era, a.period AS period_a, b.period AS period_b,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(b.center_lat - a.center_lat) / 2), 2)
               + cos(radians(a.center_lat)) * cos(radians(b.center_lat))
                 * pow(sin(radians(b.center_lon - a.center_lon) / 2), 2))) AS center_shift_km
    FROM demand_dispersion a JOIN demand_dispersion b USING (study_scope, era)
    WHERE list_position(['AM_PEAK', 'MIDDAY', 'PM_PEAK', 'NIGHT'], a.period)
        < list_position(['AM_PEAK', 'MIDDAY', 'PM_PEAK', 'NIGHT'], b.period)
)
SELECT study_scope, era, period_a, period_b, 1 - coalesce(kept, 0) AS moved_share, center_shift_km
FROM shifts LEFT JOIN common USING (study_scope, era, period_a, period_b)
