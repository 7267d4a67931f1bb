-- uses: saved_sites, era_zone_period
WITH plans AS (
    SELECT plan_id, max(centers) AS max_centers
    FROM (SELECT plan_id, time_period, count(*) AS centers FROM saved_sites GROUP BY ALL)
    GROUP BY plan_id
    HAVING count(*) = 4
), places AS (
    SELECT DISTINCT lat, lon, unnest(['AM_PEAK', 'MIDDAY', 'PM_PEAK', 'NIGHT']) AS time_period
    FROM era_zone_period
), distances AS (
    SELECT plan_id, time_period, lat, lon,
           min(2 * 6371 * asin(sqrt(
               pow(sin(radians(centroid_lat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(centroid_lat))
                 * pow(sin(radians(centroid_lon - lon) / 2), 2)))) AS km
    FROM saved_sites JOIN places USING (time_period)
    GROUP BY ALL
)
SELECT plan_id, era, max_centers,
       weighted_avg(km, if(time_period = period, trips, 0)) AS adaptive_km,
       weighted_avg(km, if(time_period = 'AM_PEAK', trips, 0)) AS static_km,
       if(static_km = 0, 0, 100 * (static_km - adaptive_km) / static_km) AS gain_pct
FROM plans JOIN distances USING (plan_id) JOIN era_zone_period USING (lat, lon)
GROUP BY plan_id, era, max_centers
