-- Every edge of every zone shape.
WITH shapes AS MATERIALIZED (
    SELECT row_number() OVER () AS shape_no, * REPLACE (zone_id::BIGINT AS zone_id) FROM taxi_zones
), pieces AS (
    SELECT * EXCLUDE (zone_geom), unnest(zone_geom) AS piece,
           generate_subscripts(zone_geom, 1) AS piece_no
    FROM shapes
), rings AS (
    SELECT * EXCLUDE (piece), unnest(piece) AS ring, generate_subscripts(piece, 1) AS ring_no
    FROM pieces
)
SELECT * EXCLUDE (a, b), a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
