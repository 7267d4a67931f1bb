-- uses: cell_rank_steps
SELECT network AS time_period, node, pagerank
FROM cell_rank_steps
WHERE network NOT IN ('complete', 'heavy') AND step = 200
