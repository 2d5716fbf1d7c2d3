-- uses: checked_actions
SELECT member_code, action_day, count(*) FILTER (is_click) AS clicks, count(*) FILTER (is_completion) AS completions,
    count(DISTINCT book_code) AS books
FROM checked_actions
WHERE status = 'accepted'
GROUP BY ALL
