-- uses: member_visits
SELECT prnts_cstmr_id, count(*) AS counted_visits, count(DISTINCT visit_no) AS true_visits,
    count(DISTINCT contract_no) AS contract_rows, counted_visits / true_visits AS inflation
FROM member_visits
WHERE run_date = DATE '2024-08-12'
GROUP BY prnts_cstmr_id
HAVING counted_visits > true_visits
