-- uses: child_segmentation, recent_reading
SELECT chldn_cstmr_id, active_days, ct_click, ct_completed, cluster, cluster_label
FROM child_segmentation
JOIN (
    SELECT customer_number, count(DISTINCT action_day) AS active_days
    FROM recent_reading
    LEFT JOIN member_links USING (member_code)
    GROUP BY ALL
) ON customer_number IS NOT DISTINCT FROM chldn_cstmr_id
