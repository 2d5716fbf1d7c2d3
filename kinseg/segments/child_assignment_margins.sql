-- uses: child_distances_by_run
SELECT *, distance / nullif(second_distance, 0) AS distance_ratio
FROM (
    SELECT chldn_cstmr_id,
        max(cluster) FILTER (choice = 1) AS cluster, max(distance) FILTER (choice = 1) AS distance,
        max(cluster) FILTER (choice = 2) AS second_cluster, max(distance) FILTER (choice = 2) AS second_distance
    FROM child_distances_by_run
    WHERE run_date = DATE '2024-08-12'
    GROUP BY chldn_cstmr_id
)
