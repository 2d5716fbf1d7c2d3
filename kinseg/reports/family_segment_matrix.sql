-- uses: parent_segmentation, child_segmentation
SELECT parent.cluster AS parent_cluster, child.cluster AS child_cluster, count(*) AS pairs,
    pairs * sum(pairs) OVER ()
        / (sum(pairs) OVER (PARTITION BY parent.cluster) * sum(pairs) OVER (PARTITION BY child.cluster)) AS lift
FROM (SELECT DISTINCT prnts_cstmr_id, chldn_cstmr_id FROM family_contracts)
JOIN parent_segmentation AS parent USING (prnts_cstmr_id)
JOIN child_segmentation AS child USING (chldn_cstmr_id)
GROUP BY parent.cluster, child.cluster
