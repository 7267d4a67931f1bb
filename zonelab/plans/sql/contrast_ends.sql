-- The two ends of each contrast.
SELECT *
FROM (VALUES ('time', 'yellow_2015', 'yellow_2024', 'all'),
             ('mode', 'yellow_2024', 'fhvhv_2024', 'all'),
             ('trend', 'fhvhv_2019', 'fhvhv_2024', 'all'),
             ('scope', 'fhvhv_2024', 'fhvhv_2024', 'manhattan'))
     AS ends (contrast, from_era, to_era, to_scope)
