-- Every raw trip with the first cleaning test that it fails. Parquet statistics leave NaN out, and
-- DuckDB skips a range test that they seem to settle, so NaN is also tested for by itself.
SELECT *,
       CASE WHEN (pickup_latitude BETWEEN 40.5 AND 40.9
                  AND pickup_longitude BETWEEN -74.3 AND -73.7) IS NOT TRUE
                 OR NOT isfinite(pickup_latitude + pickup_longitude) THEN 'pickup_outside'
            WHEN (dropoff_latitude BETWEEN 40.5 AND 40.9
                  AND dropoff_longitude BETWEEN -74.3 AND -73.7) IS NOT TRUE
                 OR NOT isfinite(dropoff_latitude + dropoff_longitude) THEN 'dropoff_outside'
            WHEN (fare_amount BETWEEN 2.5 AND 100) IS NOT TRUE
                 OR NOT isfinite(fare_amount) THEN 'bad_fare'
            WHEN (trip_distance BETWEEN 0.1 AND 50) IS NOT TRUE
                 OR NOT isfinite(trip_distance) THEN 'bad_distance'
            ELSE 'kept' END AS outcome
FROM raw_trips
