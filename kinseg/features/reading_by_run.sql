-- uses: checked_actions
-- The reading features of the default run date and of the two monthly runs before it.
SELECT run_date, customer_number AS chldn_cstmr_id,
    max(age) AS age, max(age_range) AS age_range, max(gender) AS gender, max(privilege_code) AS privilege_code,
    count(*) FILTER (is_click) // count(DISTINCT action_day) AS ct_click,
    count(*) FILTER (is_completion) // count(DISTINCT action_day) AS ct_completed,
    avg(book_level) FILTER (isfinite(book_level)) AS avg_book_idx,
    count(*) FILTER (cnts_ty_cd = 'VIDEO') // count(DISTINCT action_day) AS video_count,
    count(*) FILTER (cnts_ty_cd = 'EBOOK') // count(DISTINCT action_day) AS ebook_count,
    count(*) FILTER (cnts_ty_cd = 'PBOOK') // count(DISTINCT action_day) AS pbook_count,
    count(*) FILTER (cnts_rlm_nm = '언어') // count(DISTINCT action_day) AS lang,
    count(*) FILTER (cnts_rlm_nm = '사회역사') // count(DISTINCT action_day) AS social_history,
    count(*) FILTER (cnts_rlm_nm = '백과종합') // count(DISTINCT action_day) AS encyclopedia,
    count(*) FILTER (cnts_rlm_nm = '수리과학') // count(DISTINCT action_day) AS math_science,
    count(*) FILTER (cnts_rlm_nm = '문화예술') // count(DISTINCT action_day) AS culture_art
FROM (VALUES (DATE '2024-06-12'), (DATE '2024-07-12'), (DATE '2024-08-12')) AS runs (run_date)
JOIN checked_actions ON status = 'accepted' AND action_day BETWEEN run_date - INTERVAL 5 MONTH AND run_date
LEFT JOIN member_links USING (member_code)
LEFT JOIN (
    SELECT *,
        CASE WHEN regexp_full_match(book_idx, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(book_idx AS DOUBLE) END AS book_level
    FROM book_catalog
) ON book_cd = book_code
GROUP BY run_date, customer_number
