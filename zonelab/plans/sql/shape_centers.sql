-- Each shape's area and center of area, by the shoelace formula from its south-west corner.
-- Sums are ordered, so that equal shapes get exactly the same center.
-- uses: shape_edges
WITH shifted AS (
    SELECT *,
           min(x1) OVER (PARTITION BY shape_no) AS x0, min(y1) OVER (PARTITION BY shape_no) AS y0,
           (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS lace
    FROM shape_edges
), rings AS (
    SELECT shape_no, zone_id, zone_name, borough, x0, y0, sum(lace ORDER BY lace) AS laces,
           abs(laces) / if(ring_no = 1, 2, -2) AS area,
           sum((y1 + y2 - 2 * y0) * lace ORDER BY x1, y1) / (3 * laces) AS y,
           sum((x1 + x2 - 2 * x0) * lace ORDER BY x1, y1) / (3 * laces) AS x
    FROM shifted
    GROUP BY shape_no, zone_id, zone_name, borough, piece_no, ring_no, x0, y0
)
SELECT shape_no, zone_id, zone_name, borough, sum(area) AS area,
       y0 + sum(y * area ORDER BY y) / sum(area ORDER BY area) AS lat,
       x0 + sum(x * area ORDER BY x) / sum(area ORDER BY area) AS lon
FROM rings
GROUP BY shape_no, zone_id, zone_name, borough, x0, y0
