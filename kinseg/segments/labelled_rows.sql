-- Both labelled sets, each row with its features as a list. Missing values are null; scoring features come first.
SELECT * REPLACE (list_transform(vector, lambda v: if(isfinite(v), v, NULL)) AS vector)
FROM (
    SELECT 'parent' AS population, row_id, prnts_cstmr_id AS customer_id, cluster AS label, 8 AS n_scoring,
        ['recent_purchase_in_months', 'total_purchase_count', 'total_purchase_amount',
         'purchase_freque_last_6_months', 'purchase_cost_last_6_months', 'total_series_count', 'remain_point', 'age',
         'months_since_last_visit', 'lounge_home_visit_count', 'search_count_total', 'mtrl_search_count',
         'ai_reading_coaching_total'] AS names,
        [recent_purchase_in_months, total_purchase_count, total_purchase_amount,
         purchase_freque_last_6_months, purchase_cost_last_6_months, total_series_count, remain_point, age,
         months_since_last_visit, lounge_home_visit_count, search_count_total, mtrl_search_count,
         ai_reading_coaching_total] AS vector
    FROM parent_training
    UNION ALL
    SELECT 'child', row_id, chldn_cstmr_id, cluster, 10,
        ['age', 'ct_click', 'ct_completed', 'video_count', 'ebook_count',
         'lang', 'social_history', 'encyclopedia', 'math_science', 'culture_art'],
        [age, ct_click, ct_completed, video_count, ebook_count,
         lang, social_history, encyclopedia, math_science, culture_art]
    FROM child_training
)
