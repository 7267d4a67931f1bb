-- The centers proposed for the point-level feed.
SELECT time_period, cluster_id, centroid_lat, centroid_lon
FROM dispatch_centers
WHERE study_scope = 'all' AND era = 'yellow_2015'
