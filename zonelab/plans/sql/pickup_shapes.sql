-- Each trip with every shape around its pickup.
-- uses: numbered_trips, trip_end_shapes, shape_centers
SELECT *
FROM numbered_trips
JOIN trip_end_shapes USING (trip_no)
JOIN shape_centers USING (shape_no, zone_id)
WHERE trip_end = 'pickup'
