-- uses: purchase_features, latest_point_balance, parent_age, app_activity_features, buyer_profile
SELECT prnts_cstmr_id,
    coalesce(max(state) FILTER (part = 'purchase'), 'absent') AS purchase_state,
    coalesce(max(state) FILTER (part = 'points'), 'absent') AS points_state,
    coalesce(max(state) FILTER (part = 'age'), 'absent') AS age_state,
    coalesce(max(state) FILTER (part = 'activity'), 'absent') AS activity_state
FROM (
    SELECT prnts_cstmr_id, 'purchase' AS part,
        if(total_purchase_amount + purchase_cost_last_6_months + total_series_count IS NULL, 'incomplete', 'ok')
            AS state
    FROM purchase_features
    UNION ALL
    SELECT prnts_cstmr_id, 'points', if(remain_point IS NULL, 'incomplete', 'ok') FROM latest_point_balance
    UNION ALL
    SELECT prnts_cstmr_id, 'age', if(age IS NULL, 'incomplete', 'ok') FROM parent_age
    UNION ALL
    SELECT prnts_cstmr_id, 'activity', 'ok' FROM app_activity_features
)
WHERE prnts_cstmr_id IS NOT NULL AND prnts_cstmr_id NOT IN (SELECT prnts_cstmr_id FROM buyer_profile)
GROUP BY prnts_cstmr_id
