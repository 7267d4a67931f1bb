-- uses: numbered_trips
WITH extent AS (
    SELECT if(min(trip_distance) = max(trip_distance), 0.5, 0) AS margin,
           min(trip_distance) - margin AS low, max(trip_distance) + margin AS high
    FROM numbered_trips
), bins AS (
    SELECT unnest(range(50)) AS bin_no, low, high FROM extent WHERE low IS NOT NULL
)
SELECT bin_no, low + bin_no * (high - low) / 50 AS bin_low,
       low + (bin_no + 1) * (high - low) / 50 AS bin_high, count(trip_no) AS trips
FROM bins
LEFT JOIN numbered_trips ON least(floor((50 * (trip_distance - low)) / (high - low)), 49) = bin_no
GROUP BY bin_no, low, high
