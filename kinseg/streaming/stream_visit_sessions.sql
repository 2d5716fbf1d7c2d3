-- uses: timed_visits
WITH marked AS (
    SELECT *, visit_ts > lag(visit_ts) OVER (PARTITION BY user_seq ORDER BY visit_ts) + INTERVAL 1800 SECOND AS opens
    FROM timed_visits
    WHERE user_seq IS NOT NULL AND visit_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_seq ORDER BY visit_ts) AS session FROM marked
)
SELECT user_seq, min(visit_ts) AS session_start, max(visit_ts) AS session_end, count(*) AS visits,
    count(product_code) AS product_visits
FROM numbered
GROUP BY user_seq, session
