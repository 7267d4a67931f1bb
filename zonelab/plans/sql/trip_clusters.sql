-- Each trip with its nearest given center in standardized space, and the squared distance to it.
-- uses: numbered_trips, period_scales, trip_layouts
SELECT *, pow((pickup_lat - centroid_lat) * lat_scale, 2)
          + pow((pickup_lon - centroid_lon) * lon_scale, 2) AS squared_gap
FROM numbered_trips JOIN period_scales USING (time_period) JOIN trip_layouts USING (time_period)
QUALIFY row_number() OVER (PARTITION BY trip_no ORDER BY squared_gap, cluster_id) = 1
