-- uses: harmonized_feeds, zone_centroids
SELECT era, period, zone_id, zone_name, borough, lat, lon, count(*) AS trips
FROM harmonized_feeds JOIN zone_centroids USING (zone_id)
GROUP BY ALL
