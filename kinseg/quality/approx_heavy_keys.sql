SELECT column_name, key_value, count(*) AS est_rows
FROM (UNPIVOT child_actions ON member_code, book_code INTO NAME column_name VALUE key_value)
GROUP BY column_name, key_value
HAVING count(*) * 1000 >= (SELECT count(*) FROM child_actions)
