-- uses: balances_by_run
SELECT prnts_cstmr_id, stnd_mt, remain_point FROM balances_by_run WHERE run_date = DATE '2024-08-12'
