-- uses: trip_clusters
SELECT time_period, cluster_id, count(*) AS trip_count, avg(trip_distance) AS avg_distance,
       avg(fare_amount) AS avg_fare,
       avg(pickup_lat) AS centroid_lat, avg(pickup_lon) AS centroid_lon
FROM trip_clusters
GROUP BY ALL
