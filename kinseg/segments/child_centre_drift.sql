-- uses: child_distances_by_run, feature_scaling_stats
SELECT cluster, feature, centre_mean, count(chldn_cstmr_id) AS children, avg(vector[place]) AS current_mean,
    (current_mean - centre_mean) / scale AS shift
FROM (
    SELECT population, cluster, unnest(features) AS feature, unnest(means) AS centre_mean,
        generate_subscripts(means, 1) AS place
    FROM centres
    WHERE population = 'child'
)
JOIN feature_scaling_stats USING (population, feature)
LEFT JOIN (
    SELECT * FROM child_distances_by_run
    WHERE run_date = DATE '2024-08-12' AND choice = 1 AND chldn_cstmr_id IS NOT NULL
) USING (cluster)
GROUP BY cluster, feature, centre_mean, scale
