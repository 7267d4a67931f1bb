-- uses: trip_clusters
WITH points AS (
    SELECT trip_no, time_period, cluster_id, squared_gap,
           (pickup_lat - mean_lat) * lat_scale AS y, (pickup_lon - mean_lon) * lon_scale AS x
    FROM trip_clusters
), sums AS (
    SELECT time_period, cluster_id AS other, count(*) AS size,
           sum(x) AS sum_x, sum(y) AS sum_y, sum(x * x + y * y) AS sum_squares
    FROM points GROUP BY ALL
), totals AS (
    SELECT *, size * (x * x + y * y) - 2 * (x * sum_x + y * sum_y) + sum_squares AS total
    FROM points JOIN sums USING (time_period)
), scores AS (
    SELECT trip_no, time_period, cluster_id, squared_gap,
           min(total / nullif(size - 1, 0)) FILTER (other = cluster_id) AS a,
           min(total / size) FILTER (other != cluster_id) AS b
    FROM totals GROUP BY ALL
)
SELECT time_period, count(*) AS n, count(DISTINCT cluster_id) AS clusters,
       if(clusters > 1, avg(if(a != b, (b - a) / greatest(a, b), 0)), NULL) AS silhouette,
       sum(squared_gap) AS wssse
FROM scores
GROUP BY time_period
