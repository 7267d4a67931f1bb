-- The first 200 PageRank steps on each period's graph, the 'complete' one and the 'heavy' one.
-- uses: cell_edges
WITH RECURSIVE edges AS (
    SELECT coalesce(time_period, 'complete') AS network, src, dst, weight FROM cell_edges
    UNION ALL
    SELECT 'heavy', src, dst, weight FROM cell_edges WHERE time_period IS NULL AND weight >= 50
), shares AS MATERIALIZED (
    SELECT network, src, dst, weight / sum(weight) OVER (PARTITION BY network, src) AS share
    FROM edges
), nodes AS (
    SELECT network, node, bool_or(leaves) AS has_exit
    FROM (SELECT network, unnest([src, dst]) AS node, unnest([true, false]) AS leaves FROM edges)
    GROUP BY ALL
), steps AS (
    SELECT 0 AS step, *, 1 / count(*) OVER (PARTITION BY network) AS pagerank, 0::DOUBLE AS earlier
    FROM nodes
    UNION ALL
    SELECT step + 1, network, node, has_exit,
           (0.15 + 0.85 * sum(if(has_exit, 0, pagerank)) OVER whole) / count(*) OVER whole
               + 0.85 * coalesce(inflow, 0),
           pagerank
    FROM steps
    LEFT JOIN (SELECT s.network, dst AS node, sum(pagerank * share) AS inflow
               FROM shares s JOIN steps r ON r.network = s.network AND r.node = s.src
               GROUP BY ALL) USING (network, node)
    WHERE step < 200
    WINDOW whole AS (PARTITION BY network)
)
SELECT *, split_part(node, ',', 1)::DOUBLE AS lat, split_part(node, ',', 2)::DOUBLE AS lon
FROM steps
