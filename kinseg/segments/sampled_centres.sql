-- uses: labelled_values, training_sample
SELECT population, label AS cluster_label, feature, avg(value) AS full_mean,
    count(value) FILTER (draw_no IS NOT NULL) AS n_sampled,
    avg(value) FILTER (draw_no IS NOT NULL) AS sample_mean
FROM labelled_values
LEFT JOIN training_sample USING (population, row_id)
WHERE label IS NOT NULL AND place <= n_scoring
GROUP BY ALL
