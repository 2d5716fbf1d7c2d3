-- uses: timed_visits
SELECT DISTINCT user_seq, menu_code, menu_params, visit_ts FROM timed_visits WHERE visit_ts IS NOT NULL
