-- uses: checked_actions
-- The reading actions of the five months up to the default run date.
SELECT * FROM checked_actions
WHERE status = 'accepted' AND action_day BETWEEN DATE '2024-03-12' AND DATE '2024-08-12'
