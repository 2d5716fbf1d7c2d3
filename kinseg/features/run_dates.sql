-- The default run date and the run six months before, each with the last order day and balance month it sees.
SELECT * FROM (
    VALUES (DATE '2024-08-12', NULL::DATE, NULL::VARCHAR), (DATE '2024-02-12', DATE '2024-02-12', '202402')
) AS runs (run_date, last_day, last_month)
