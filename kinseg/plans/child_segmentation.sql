-- uses: child_distances_by_run
SELECT * EXCLUDE (run_date, vector, distance, choice)
FROM child_distances_by_run
WHERE run_date = DATE '2024-08-12' AND choice = 1
