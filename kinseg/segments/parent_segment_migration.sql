-- uses: parents_scored_by_run
SELECT from_cluster, to_cluster, count(*) AS parents, parents / sum(parents) OVER (PARTITION BY from_cluster) AS share
FROM (
    SELECT max(cluster) FILTER (run_date = DATE '2024-02-12') AS from_cluster,
        max(cluster) FILTER (run_date = DATE '2024-08-12') AS to_cluster
    FROM parents_scored_by_run
    GROUP BY prnts_cstmr_id
)
GROUP BY from_cluster, to_cluster
