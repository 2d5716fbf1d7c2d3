-- Every visit, with its time if the text is valid and its product code if it has one.
SELECT *,
    CASE WHEN regexp_full_match(reg_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND reg_date >= '0001'
        THEN try_strptime(reg_date, '%Y-%m-%d %H:%M:%S') END AS visit_ts,
    CASE WHEN starts_with(menu_params, 'prdMstCd=')
        THEN nullif(regexp_extract(menu_params, 'prdMstCd=([^&]+)', 1), '') END AS product_code
FROM menu_visits
