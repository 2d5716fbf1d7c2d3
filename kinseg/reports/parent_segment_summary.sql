-- uses: parent_segmentation
SELECT cluster, cluster_label, count(*) AS parents, parents / sum(parents) OVER () AS parent_share,
    sum(total_purchase_amount) AS amount, median(total_purchase_amount) AS median_amount,
    avg(recent_purchase_in_months) AS mean_recency, avg(remain_point) AS mean_points, avg(age) AS mean_age,
    count(*) FILTER (ai_reading_coaching_total > 0) / parents AS coached_share
FROM parent_segmentation
GROUP BY cluster, cluster_label
