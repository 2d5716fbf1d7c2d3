WITH stamps AS (
    SELECT cstmr_id, last_updt_dt, max(cstmr_sts_cd) AS cstmr_sts_cd
    FROM customer_versions
    WHERE last_updt_dt IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cstmr_id ORDER BY last_updt_dt)
        - row_number() OVER (PARTITION BY cstmr_id, cstmr_sts_cd ORDER BY last_updt_dt) AS period
    FROM stamps
)
SELECT cstmr_id, min(last_updt_dt) AS valid_from,
    lead(valid_from) OVER (PARTITION BY cstmr_id ORDER BY valid_from) AS valid_to,
    cstmr_sts_cd, count(*) AS n_stamps
FROM numbered
GROUP BY cstmr_id, cstmr_sts_cd, period
