-- The rows of the four eras that report zone ids, in one shape.
SELECT 'green_2015' AS era, pickup_datetime, true AS in_era,
       pickup_location_id IS NOT NULL AS has_pickup,
       try_cast(regexp_extract(pickup_location_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS zone_id,
       try_cast(regexp_extract(dropoff_location_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
           AS dest_zone
FROM green_2015
UNION ALL
SELECT era, pickup_datetime, coalesce(year(pickup_datetime) = right(era, 4)::INT, false),
       pulocationid IS NOT NULL, pulocationid, dolocationid
FROM (
    SELECT 'fhvhv_2024' AS era, pickup_datetime, pulocationid, dolocationid FROM fhvhv_2024
    UNION ALL SELECT 'fhvhv_2019', pickup_datetime, pulocationid, dolocationid FROM fhvhv_2019_early
    UNION ALL SELECT 'fhvhv_2019', pickup_datetime, pulocationid, dolocationid FROM fhvhv_2019_later
    UNION ALL
    SELECT 'yellow_2024', tpep_pickup_datetime, pulocationid, dolocationid FROM yellow_2024
)
