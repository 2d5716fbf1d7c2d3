-- uses: checked_actions
SELECT status, action_day, count(*) AS n_rows FROM checked_actions GROUP BY ALL
