-- uses: trip_outcomes
SELECT file_month, outcome, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share
FROM trip_outcomes
GROUP BY file_month, outcome
