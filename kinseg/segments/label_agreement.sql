-- uses: labelled_rows_scored
SELECT population, label AS given_label, cluster_label AS assigned_label, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY population, label) AS share
FROM labelled_rows_scored
WHERE label IS NOT NULL
GROUP BY population, label, cluster_label
