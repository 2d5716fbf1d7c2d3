-- uses: checked_actions
WITH active AS (
    SELECT DISTINCT customer_number AS chldn_cstmr_id, action_day
    FROM checked_actions
    JOIN member_links USING (member_code)
    WHERE status = 'accepted' AND action_day <= DATE '2024-08-12' AND customer_number IS NOT NULL
), runs AS (
    SELECT chldn_cstmr_id, count(*) AS days, min(action_day) AS first_day, max(action_day) AS final_day
    FROM (
        SELECT *, action_day - row_number() OVER (PARTITION BY chldn_cstmr_id ORDER BY action_day)::INT AS run
        FROM active
    )
    GROUP BY chldn_cstmr_id, run
)
SELECT chldn_cstmr_id, sum(days)::BIGINT AS active_days, count(*) AS streaks, max(days) AS longest_streak,
    first(first_day ORDER BY days DESC, first_day) AS longest_start,
    max(if(final_day = DATE '2024-08-12', days, 0)) AS current_streak
FROM runs
GROUP BY chldn_cstmr_id
