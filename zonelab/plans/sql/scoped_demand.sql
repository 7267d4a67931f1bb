-- The era table's rows, numbered, under each study scope that they belong to.
-- uses: era_zone_period
SELECT row_number() OVER () AS point_no, *
FROM (SELECT 'all' AS study_scope, * FROM era_zone_period
      UNION ALL
      SELECT 'manhattan', * FROM era_zone_period WHERE borough = 'Manhattan')
