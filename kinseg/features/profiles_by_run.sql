-- uses: purchases_by_run, balances_by_run, ages_by_run, activity_by_run
SELECT * FROM (
    SELECT * EXCLUDE (stnd_mt)
    FROM purchases_by_run
    JOIN balances_by_run USING (run_date, prnts_cstmr_id)
    JOIN ages_by_run USING (run_date, prnts_cstmr_id)
    JOIN activity_by_run USING (run_date, prnts_cstmr_id)
)
WHERE COLUMNS(*) IS NOT NULL
