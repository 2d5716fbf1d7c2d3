-- uses: timed_visits
SELECT visit_ts::DATE AS visit_day, menu_name,
    count(*) FILTER (load_dt <= visit_ts + INTERVAL 24 HOUR) AS visits,
    count(*) FILTER (load_dt > visit_ts + INTERVAL 24 HOUR) AS late_visits
FROM timed_visits
JOIN menus USING (menu_code)
WHERE visit_ts IS NOT NULL AND menu_name <> 'NULL'
GROUP BY ALL
