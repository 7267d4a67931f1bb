-- The size of each published table after a rebuild in which nothing fails.
-- uses: trips_with_period, zone_demand, od_matrix, era_zone_period
SELECT tbl, 'published' AS status, table_rows, coalesce(trips, 0)::BIGINT AS trips,
       NULL::VARCHAR AS error
FROM (SELECT 'cleaned_trips' AS tbl, count(*) AS table_rows, count(*) AS trips
      FROM trips_with_period
      UNION ALL SELECT 'zone_demand', count(*), sum(trip_count) FROM zone_demand
      UNION ALL SELECT 'od_matrix', count(*), sum(trip_volume) FROM od_matrix
      UNION ALL SELECT 'era_zone_period', count(*), sum(trips) FROM era_zone_period)
