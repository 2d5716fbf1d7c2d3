-- uses: labelled_rows_scored
SELECT row_id, prnts_cstmr_id, scored.cluster, cluster_label, distance
FROM labelled_rows_scored AS scored
JOIN parent_training USING (row_id)
WHERE population = 'parent'
