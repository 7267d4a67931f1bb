-- uses: numbered_trips, period_scales
SELECT time_period, pickup_lat, pickup_lon,
       (pickup_lat - mean_lat) * lat_scale AS z_lat, (pickup_lon - mean_lon) * lon_scale AS z_lon
FROM numbered_trips JOIN period_scales USING (time_period)
