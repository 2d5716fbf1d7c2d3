SELECT link, count(*) AS n_rows, count(*) - count(key) AS null_rows,
    count(key) FILTER (matches = 0) AS orphan_rows, count(DISTINCT key) FILTER (matches = 0) AS orphan_keys,
    count(*) FILTER (matches > 1) AS multi_rows
FROM (
    SELECT 'action_member' AS link, member_code AS key,
        (SELECT count(*) FROM member_links WHERE member_links.member_code = child_actions.member_code) AS matches
    FROM child_actions
    UNION ALL
    SELECT 'action_book', book_code, (SELECT count(*) FROM book_catalog WHERE book_cd = book_code) FROM child_actions
    UNION ALL
    SELECT 'visit_member', user_seq, (SELECT count(*) FROM member_links WHERE member_code = user_seq) FROM menu_visits
    UNION ALL
    SELECT 'visit_menu', menu_code, (SELECT count(*) FROM menus WHERE menus.menu_code = menu_visits.menu_code)
    FROM menu_visits
    UNION ALL
    SELECT 'order_customer', prnts_cstmr_id, (SELECT count(*) FROM customer_versions WHERE cstmr_id = prnts_cstmr_id)
    FROM order_history
)
GROUP BY link
