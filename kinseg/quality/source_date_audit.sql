-- uses: dated_orders, timed_visits, checked_actions
SELECT column_name, count(*) - count(text) AS n_null, count(text) - count(day) AS n_invalid, count(day) AS n_valid,
    count(*) FILTER (day > DATE '2024-08-12') AS n_future, min(day) AS first_day, max(day) AS last_day
FROM (
    SELECT 'prf_ymd' AS column_name, prf_ymd AS text, order_day AS day FROM dated_orders
    UNION ALL
    SELECT 'reg_date', reg_date, visit_ts::DATE FROM timed_visits
    UNION ALL
    SELECT 'stnd_ymd', stnd_ymd, action_day FROM checked_actions
    UNION ALL
    SELECT 'lgal_brthy', lgal_brthy,
        CASE WHEN lgal_brthy SIMILAR TO '[0-9]{8}' AND lgal_brthy >= '0001'
            THEN try_strptime(lgal_brthy, '%Y%m%d')::DATE END
    FROM customer_versions
    UNION ALL
    SELECT 'stnd_mt', stnd_mt,
        CASE WHEN stnd_mt SIMILAR TO '[0-9]{6}' AND stnd_mt >= '0001' THEN try_strptime(stnd_mt, '%Y%m')::DATE END
    FROM point_balances
)
GROUP BY column_name
