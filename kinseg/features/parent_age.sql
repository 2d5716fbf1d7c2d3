-- uses: ages_by_run
SELECT prnts_cstmr_id, age FROM ages_by_run WHERE run_date = DATE '2024-08-12'
