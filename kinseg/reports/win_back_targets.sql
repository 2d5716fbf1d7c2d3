-- uses: purchase_features, latest_point_balance, recent_reading
SELECT prnts_cstmr_id, recent_purchase_in_months, total_purchase_amount, remain_point,
    count(DISTINCT reader) AS active_children
FROM purchase_features
JOIN latest_point_balance USING (prnts_cstmr_id)
LEFT JOIN family_contracts USING (prnts_cstmr_id)
LEFT JOIN (SELECT DISTINCT customer_number AS reader FROM recent_reading JOIN member_links USING (member_code))
    ON reader = chldn_cstmr_id
WHERE purchase_freque_last_6_months = 0 AND remain_point > 0
GROUP BY ALL
