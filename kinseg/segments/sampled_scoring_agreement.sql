-- uses: parents_scored_by_run, child_distances_by_run, sampled_centres
WITH scored AS (
    SELECT 'parent' AS population, prnts_cstmr_id AS customer_id, cluster_label AS full_label, vector
    FROM parents_scored_by_run
    WHERE run_date = DATE '2024-08-12'
    UNION ALL
    SELECT 'child', chldn_cstmr_id, cluster_label, vector
    FROM child_distances_by_run
    WHERE run_date = DATE '2024-08-12' AND choice = 1
), rescored AS (
    SELECT population, full_label, cluster_label AS sampled_label,
        sum((vector[list_position(features, feature)] - sample_mean) ^ 2 ORDER BY feature) AS square
    FROM scored
    JOIN centres USING (population)
    JOIN sampled_centres USING (population, cluster_label)
    GROUP BY population, customer_id, full_label, cluster_label
    HAVING count(sample_mean) = count(*)
    QUALIFY row_number() OVER (PARTITION BY population, customer_id ORDER BY square, cluster_label) = 1
)
SELECT population, full_label, sampled_label, count(*) AS customers,
    customers / sum(customers) OVER (PARTITION BY population, full_label) AS share
FROM rescored
GROUP BY population, full_label, sampled_label
