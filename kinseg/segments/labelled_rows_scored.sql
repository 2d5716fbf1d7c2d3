-- uses: labelled_values, centres
-- The nearest centre of every labelled-set row that has all its scoring features.
SELECT population, row_id, label, cluster, cluster_label,
    sqrt(sum((value - means[place]) ^ 2 ORDER BY place)) AS distance
FROM labelled_values
JOIN centres USING (population)
WHERE place <= n_scoring AND usable
GROUP BY population, row_id, label, cluster, cluster_label
HAVING count(value) = count(*)
QUALIFY row_number() OVER (PARTITION BY population, row_id ORDER BY distance, cluster) = 1
