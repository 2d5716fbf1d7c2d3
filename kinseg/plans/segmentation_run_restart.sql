-- uses: parent_segmentation, child_segmentation
SELECT 'parent' AS population, prnts_cstmr_id AS customer_id, cluster, cluster_label FROM parent_segmentation
UNION ALL
SELECT 'child', chldn_cstmr_id, cluster, cluster_label FROM child_segmentation
