-- uses: timed_visits, dated_orders
SELECT date_trunc('month', search_day)::DATE AS search_month, count(*) AS search_days,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM dated_orders
        WHERE prnts_cstmr_id = customer_number AND ntprc_amt > 0 AND order_day - search_day BETWEEN 0 AND 7
    )) AS converted_days,
    converted_days / search_days AS conversion
FROM (
    SELECT DISTINCT customer_number, visit_ts::DATE AS search_day
    FROM timed_visits
    JOIN menus USING (menu_code)
    JOIN member_links ON member_code = user_seq
    WHERE menu_name = '북클럽몰>검색결과 상품 목록' AND visit_ts IS NOT NULL AND customer_number IS NOT NULL
)
GROUP BY search_month
