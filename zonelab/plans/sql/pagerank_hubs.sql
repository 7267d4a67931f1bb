-- uses: cell_rank_steps
WITH heavy AS (
    SELECT * FROM cell_rank_steps WHERE network = 'heavy'
), settled AS (
    SELECT step FROM heavy GROUP BY step HAVING sum(abs(pagerank - earlier)) < count(*) * 1e-6
)
SELECT node, pagerank, lat AS origin_lat, lon AS origin_lon
FROM heavy
WHERE has_exit AND step = (SELECT min(step) FROM settled)
ORDER BY pagerank DESC, node
LIMIT 25
