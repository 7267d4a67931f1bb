-- uses: numbered_trips
SELECT * EXCLUDE (trip_no, file_month) FROM numbered_trips
