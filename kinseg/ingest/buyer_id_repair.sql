WITH known AS (
    SELECT DISTINCT cstmr_id, nullif(ltrim(trim(cstmr_id, ' '), '0'), '') AS bare FROM customer_versions
), alike AS (
    SELECT bare, list(cstmr_id) AS ids FROM known GROUP BY bare
), judged AS (
    SELECT *,
        CASE
            WHEN prnts_cstmr_id IS NULL THEN 'missing'
            WHEN prnts_cstmr_id IN (SELECT cstmr_id FROM known) THEN 'known'
            WHEN len(ids) = 1 THEN 'repaired'
            WHEN len(ids) > 1 THEN 'ambiguous'
            ELSE 'unknown'
        END AS status
    FROM order_history
    LEFT JOIN alike ON bare = ltrim(trim(prnts_cstmr_id, ' '), '0')
)
SELECT prnts_cstmr_id AS source_id, status,
    CASE status WHEN 'known' THEN prnts_cstmr_id WHEN 'repaired' THEN ids[1] END AS prnts_cstmr_id,
    prf_ymd, ntprc_amt, series_count, load_dt
FROM judged
