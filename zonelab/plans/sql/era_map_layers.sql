-- uses: era_zone_period, cluster_mass
SELECT era,
       MAP {'yellow_2015': 'Yellow ''15', 'green_2015': 'Green ''15', 'yellow_2024': 'Yellow ''24',
            'fhvhv_2019': 'FHV ''19', 'fhvhv_2024': 'FHV ''24'}[era] AS label,
       * EXCLUDE (era)
FROM (SELECT era, period, 'zones' AS layer, round(lat, 5) AS lat, round(lon, 5) AS lon, trips
      FROM era_zone_period
      UNION ALL
      SELECT era, period, 'centroids', centroid_lat, centroid_lon, trip_count
      FROM cluster_mass SEMI JOIN era_zone_period USING (era, period)
      WHERE study_scope = 'all')
