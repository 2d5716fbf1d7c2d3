-- uses: run_dates
SELECT DISTINCT ON (run_date, prnts_cstmr_id) run_date, prnts_cstmr_id, stnd_mt, remain_point
FROM run_dates
JOIN point_balances ON (stnd_mt > last_month) IS NOT TRUE
ORDER BY stnd_mt DESC NULLS FIRST, remain_point DESC NULLS LAST
