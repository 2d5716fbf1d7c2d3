SELECT DISTINCT ON (cstmr_id) *
FROM customer_versions
ORDER BY last_updt_dt DESC NULLS LAST, lgal_brthy DESC NULLS LAST, sxdn_cd DESC NULLS LAST, cstmr_sts_cd DESC NULLS LAST
