WITH delivered AS (
    SELECT 'fhvhv_2019' AS feed, file_month, 'airport_fee' AS column_name,
           airport_fee::DOUBLE AS number, NULL::VARCHAR AS text
    FROM fhvhv_2019_early
    UNION ALL
    SELECT 'fhvhv_2019', file_month, 'wav_match_flag', wav_match_flag, NULL FROM fhvhv_2019_early
    UNION ALL
    SELECT 'fhvhv_2019', file_month, 'airport_fee', airport_fee, NULL FROM fhvhv_2019_later
    UNION ALL
    SELECT 'fhvhv_2019', file_month, 'wav_match_flag', NULL, wav_match_flag FROM fhvhv_2019_later
    UNION ALL
    SELECT 'green_2015', file_month, unnest(['pickup_location_id', 'dropoff_location_id']), NULL,
           unnest([pickup_location_id, dropoff_location_id])
    FROM green_2015
), judged AS (
    SELECT *, CASE
        WHEN number IS NULL AND text IS NULL THEN 'null'
        WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS BIGINT) IS NOT NULL
            THEN 'exact'
        WHEN isfinite(number) AND number >= -pow(2, 63) AND number < pow(2, 63)
            THEN if(number = floor(number), 'exact', 'lossy')
        ELSE 'unreadable' END AS outcome
    FROM delivered
), counted AS (
    SELECT feed, file_month, column_name, count(*) AS source_rows,
           count(*) FILTER (outcome = 'null') AS null_values,
           count(*) FILTER (outcome = 'exact') AS exact_values,
           count(*) FILTER (outcome = 'lossy') AS lossy_values,
           count(*) FILTER (outcome = 'unreadable') AS unreadable_values
    FROM judged
    GROUP BY ALL
)
SELECT *, bool_and(null_values + exact_values = source_rows)
              OVER (PARTITION BY feed, file_month) AS delivery_ok
FROM counted
