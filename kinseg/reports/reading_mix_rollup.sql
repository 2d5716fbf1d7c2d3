-- uses: recent_reading
SELECT (3 - grouping(age_range) - grouping(cnts_rlm_nm) - grouping(cnts_ty_cd))::INT AS depth,
    age_range, cnts_rlm_nm, cnts_ty_cd,
    count(*) FILTER (is_click) AS clicks, count(*) FILTER (is_completion) AS completions,
    count(DISTINCT member_code) AS readers
FROM recent_reading
LEFT JOIN book_catalog ON book_cd = book_code
GROUP BY ROLLUP (age_range, cnts_rlm_nm, cnts_ty_cd)
