-- uses: era_zone_period
SELECT row_number() OVER (ORDER BY era, period, zone_id, lat, lon,
                                   zone_name NULLS FIRST, borough NULLS FIRST) AS record_no, *
FROM era_zone_period
