SELECT column_name, value, count(*) AS occurrences
FROM (SELECT unnest(['pickup_location_id', 'dropoff_location_id']) AS column_name,
             unnest([pickup_location_id, dropoff_location_id]) AS value
      FROM green_2015)
WHERE value IS NOT NULL
  AND (NOT regexp_full_match(value, ' *[+-]?[0-9]+ *') OR try_cast(value AS BIGINT) IS NULL)
GROUP BY ALL
