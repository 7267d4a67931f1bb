-- uses: numbered_trips, trip_layouts
WITH zoned AS (
    SELECT *, unnest(['adaptive', 'static']) AS zoning,
           unnest([time_period, 'AM_PEAK']) AS layout_period
    FROM numbered_trips
), distances AS (
    SELECT trip_no, zoning, t.time_period, cluster_id,
           pow(sin(radians(centroid_lat - pickup_lat) / 2), 2)
           + cos(radians(pickup_lat)) * cos(radians(centroid_lat))
             * pow(sin(radians(centroid_lon - pickup_lon) / 2), 2) AS from_pickup,
           pow(sin(radians(centroid_lat - dropoff_lat) / 2), 2)
           + cos(radians(dropoff_lat)) * cos(radians(centroid_lat))
             * pow(sin(radians(centroid_lon - dropoff_lon) / 2), 2) AS from_dropoff
    FROM zoned t JOIN trip_layouts c ON c.time_period = layout_period
), marked AS (
    SELECT *,
           row_number() OVER (trip ORDER BY from_pickup, cluster_id) = 1 AS starts_here,
           row_number() OVER (trip ORDER BY from_dropoff, cluster_id) = 1 AS ends_here
    FROM distances
    WINDOW trip AS (PARTITION BY trip_no, zoning)
), counted AS (
    SELECT zoning, time_period, cluster_id,
           count(*) FILTER (starts_here) AS pickups, count(*) FILTER (ends_here) AS dropoffs,
           count(*) FILTER (starts_here AND ends_here) AS internal_trips
    FROM marked
    GROUP BY ALL
)
SELECT *, dropoffs - pickups AS net_inflow,
       sum(internal_trips) OVER whole / sum(pickups) OVER whole AS contained_share
FROM counted
WINDOW whole AS (PARTITION BY zoning, time_period)
