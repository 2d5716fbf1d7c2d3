-- uses: child_distances_by_run
SELECT run_date AS stnd_ymd, chldn_cstmr_id, cluster, cluster_label FROM child_distances_by_run WHERE choice = 1
