-- uses: parents_scored_by_run
SELECT * EXCLUDE (run_date, features, means, vector, distance)
FROM parents_scored_by_run
WHERE run_date = DATE '2024-08-12'
