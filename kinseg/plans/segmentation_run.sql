-- uses: centres, segmentation_run_restart
SELECT population, cluster, centres.cluster_label, count(scored.cluster_label) AS customers
FROM centres
LEFT JOIN segmentation_run_restart AS scored USING (population, cluster)
GROUP BY ALL
