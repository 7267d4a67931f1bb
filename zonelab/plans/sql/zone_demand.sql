-- uses: zone_demand_upsert
SELECT * EXCLUDE (last_file_month) FROM zone_demand_upsert
