-- uses: shape_centers
SELECT zone_id, zone_name, borough, lat, lon FROM shape_centers
