-- uses: cell_rank_steps
SELECT node, lat, lon, pagerank FROM cell_rank_steps WHERE network = 'complete' AND step = 200
