-- Every order, with its date if the text is valid.
SELECT *,
    CASE WHEN regexp_full_match(prf_ymd, '[0-9]{8}') AND prf_ymd >= '0001'
        THEN try_strptime(prf_ymd, '%Y%m%d')::DATE END AS order_day
FROM order_history
