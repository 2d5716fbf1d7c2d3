-- uses: profiles_by_run, centres
SELECT profiles_by_run.*, cluster, cluster_label, features, means,
    [recent_purchase_in_months, total_purchase_count, total_purchase_amount, purchase_freque_last_6_months,
     purchase_cost_last_6_months, total_series_count, remain_point, age]::DOUBLE[] AS vector,
    sqrt(list_sum(list_transform(vector, lambda v, place: (v - means[place]) ^ 2))) AS distance
FROM profiles_by_run, (SELECT * FROM centres WHERE population = 'parent' AND usable)
QUALIFY row_number() OVER (PARTITION BY run_date, prnts_cstmr_id ORDER BY distance, cluster) = 1
