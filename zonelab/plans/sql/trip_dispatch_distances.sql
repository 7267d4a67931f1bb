-- Each trip with its nearest center under its own period's layout and under the morning's.
-- uses: numbered_trips, trip_layout_distances
SELECT t.*, own.cluster_id AS adaptive_id, own.km AS adaptive_km,
       fixed.cluster_id AS static_id, fixed.km AS static_km
FROM numbered_trips t
LEFT JOIN trip_layout_distances own ON own.trip_no = t.trip_no AND own.layout_period = time_period
LEFT JOIN trip_layout_distances fixed
    ON fixed.trip_no = t.trip_no AND fixed.layout_period = 'AM_PEAK'
