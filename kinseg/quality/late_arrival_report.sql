-- uses: dated_orders, timed_visits, checked_actions
SELECT table_name, date_trunc('month', load_dt)::DATE AS load_month, count(*) AS n_rows,
    count(*) FILTER (lag > 1) AS late_rows,
    list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100]::INT AS p99_lag_days,
    max(lag)::INT AS max_lag_days
FROM (
    SELECT 'order_history' AS table_name, load_dt, load_dt::DATE - order_day AS lag FROM dated_orders
    UNION ALL
    SELECT 'menu_visits', load_dt, load_dt::DATE - visit_ts::DATE FROM timed_visits
    UNION ALL
    SELECT 'child_actions', load_dt, load_dt::DATE - action_day FROM checked_actions
)
WHERE lag IS NOT NULL
GROUP BY table_name, load_month
