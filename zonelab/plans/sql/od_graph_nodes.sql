-- uses: cell_edges
WITH edges AS (
    SELECT * FROM cell_edges WHERE time_period IS NULL AND weight >= 50
), leaving AS (
    SELECT src AS node, count(*) AS edges, sum(weight) AS volume,
           split_part(src, ',', 1)::DOUBLE AS lat, split_part(src, ',', 2)::DOUBLE AS lon
    FROM edges GROUP BY src
), arriving AS (
    SELECT dst AS node, count(*) AS edges, sum(weight) AS volume FROM edges GROUP BY dst
)
SELECT node, lat AS origin_lat, lon AS origin_lon,
       coalesce(leaving.edges, 0) AS out_edges, coalesce(arriving.edges, 0) AS in_edges,
       coalesce(leaving.volume, 0)::BIGINT AS out_volume,
       coalesce(arriving.volume, 0)::BIGINT AS in_volume,
       count(*) OVER () AS graph_nodes, (SELECT count(*) FROM edges) AS graph_edges
FROM leaving FULL JOIN arriving USING (node)
