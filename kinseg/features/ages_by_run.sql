-- uses: run_dates
SELECT run_date, cstmr_id AS prnts_cstmr_id,
    CASE WHEN regexp_full_match(lgal_brthy, '[0-9]{8}') AND lgal_brthy >= '0001'
        THEN date_sub('year', try_strptime(lgal_brthy, '%Y%m%d'), run_date) END AS age
FROM run_dates, (
    SELECT DISTINCT ON (cstmr_id) cstmr_id, lgal_brthy
    FROM customer_versions
    ORDER BY last_updt_dt DESC NULLS LAST, lgal_brthy DESC NULLS LAST
)
WHERE cstmr_id IN (
    SELECT prnts_cstmr_id FROM family_contracts
    WHERE chldn_cstmr_id IS NOT NULL AND cntrt_sts_cd IN ('1', '3', '4', '6') AND bsns_orgn_scn_cd = '2000'
)
