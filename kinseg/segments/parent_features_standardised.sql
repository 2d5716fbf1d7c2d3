-- uses: labelled_values, feature_scaling_stats
SELECT row_id, prnts_cstmr_id,
    z[1] AS recent_purchase_in_months,
    z[2] AS total_purchase_count,
    z[3] AS total_purchase_amount,
    z[4] AS purchase_freque_last_6_months,
    z[5] AS purchase_cost_last_6_months,
    z[6] AS total_series_count,
    z[7] AS remain_point,
    z[8] AS age,
    z[9] AS months_since_last_visit,
    z[10] AS lounge_home_visit_count,
    z[11] AS search_count_total,
    z[12] AS mtrl_search_count,
    z[13] AS ai_reading_coaching_total,
    cluster
FROM parent_training
JOIN (
    SELECT row_id, list(if(sd = 0, value * 0, (value - mean) / scale) ORDER BY place) AS z
    FROM labelled_values
    JOIN feature_scaling_stats USING (population, feature)
    WHERE population = 'parent'
    GROUP BY row_id
) USING (row_id)
