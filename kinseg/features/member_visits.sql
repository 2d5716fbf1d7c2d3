-- uses: run_dates, timed_visits
-- Per run, every pairing of a counted visit with a login row and a live contract.
SELECT run_date, prnts_cstmr_id, visit_no, contract_no, visit_ts, menu_name, product_code
FROM run_dates
JOIN (SELECT *, row_number() OVER () AS visit_no FROM timed_visits)
    ON visit_ts BETWEEN run_date - INTERVAL 24 MONTH AND run_date
JOIN menus USING (menu_code)
JOIN member_links ON member_code = user_seq
JOIN (SELECT *, row_number() OVER () AS contract_no FROM family_contracts) ON prnts_cstmr_id = customer_number
WHERE menu_name <> 'NULL' AND subscriber_type = 'M' AND mem_status IN ('1', '3')
