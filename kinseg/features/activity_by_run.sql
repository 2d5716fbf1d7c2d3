-- uses: member_visits
SELECT run_date, prnts_cstmr_id,
    date_sub('month', max(visit_ts), run_date::TIMESTAMP)::INT AS months_since_last_visit,
    count(*) FILTER (menu_name = '라운지 홈') AS lounge_home_visit_count,
    count(*) FILTER (menu_name = '북클럽몰>검색결과 상품 목록') AS search_count_total,
    count(mtrl_nm) AS mtrl_search_count,
    count(*) FILTER (menu_name = 'AI독서코칭') AS ai_reading_coaching_total
FROM member_visits
LEFT JOIN materials ON mno = product_code
GROUP BY run_date, prnts_cstmr_id
