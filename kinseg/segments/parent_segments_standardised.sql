-- uses: parents_scored_by_run, feature_scaling_stats
SELECT *, cluster <> raw_cluster AS changed
FROM (
    SELECT prnts_cstmr_id, scored.cluster AS raw_cluster, centres.cluster,
        sqrt(sum(((vector[place] - centres.means[place]) / scale) ^ 2 ORDER BY place)) AS distance
    FROM parents_scored_by_run AS scored, centres, range(1, 9) AS places (place), feature_scaling_stats AS stats
    WHERE run_date = DATE '2024-08-12' AND centres.population = 'parent' AND usable
        AND stats.population = 'parent' AND stats.feature = centres.features[place]
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY prnts_cstmr_id ORDER BY distance, cluster) = 1
