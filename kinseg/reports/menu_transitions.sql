-- uses: timed_visits
SELECT from_menu, to_menu, count(*) AS visits, visits / sum(visits) OVER (PARTITION BY from_menu) AS share
FROM (
    SELECT menu_code AS from_menu,
        CASE WHEN lead(visit_ts) OVER login <= visit_ts + INTERVAL 1800 SECOND THEN lead(menu_code) OVER login END
            AS to_menu
    FROM (SELECT DISTINCT user_seq, menu_code, visit_ts FROM timed_visits)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW login AS (PARTITION BY user_seq ORDER BY visit_ts, menu_code)
)
GROUP BY from_menu, to_menu
