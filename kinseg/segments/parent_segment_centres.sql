-- uses: centres
SELECT cluster, cluster_label, n_rows,
    means[1] AS recent_purchase_in_months,
    means[2] AS total_purchase_count,
    means[3] AS total_purchase_amount,
    means[4] AS purchase_freque_last_6_months,
    means[5] AS purchase_cost_last_6_months,
    means[6] AS total_series_count,
    means[7] AS remain_point,
    means[8] AS age
FROM centres
WHERE population = 'parent'
