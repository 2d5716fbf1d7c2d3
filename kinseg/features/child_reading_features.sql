-- uses: reading_by_run
SELECT * EXCLUDE (run_date) FROM reading_by_run WHERE run_date = DATE '2024-08-12'
