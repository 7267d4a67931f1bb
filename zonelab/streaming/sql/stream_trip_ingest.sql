-- uses: trips_with_period
SELECT * FROM trips_with_period
