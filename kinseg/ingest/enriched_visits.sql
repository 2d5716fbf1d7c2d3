-- uses: timed_visits
SELECT user_seq, visit_ts, menu_code, nullif(menu_name, 'NULL') AS menu_name, product_code, mtrl_nm
FROM timed_visits
LEFT JOIN menus USING (menu_code)
LEFT JOIN materials ON mno = product_code
WHERE visit_ts IS NOT NULL
