-- uses: era_zone_period
SELECT * FROM era_zone_period
