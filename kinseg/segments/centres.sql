-- uses: labelled_values
-- Every segment's means over the scoring features, as a list.
SELECT population, (row_number() OVER (PARTITION BY population ORDER BY label) - 1)::INT AS cluster,
    label AS cluster_label, n_rows,
    list(feature ORDER BY place) AS features, list(mean ORDER BY place) AS means, count(mean) = count(*) AS usable
FROM (
    SELECT population, label, place, feature, count(*) AS n_rows, avg(value) AS mean
    FROM labelled_values
    WHERE label IS NOT NULL AND place <= n_scoring
    GROUP BY ALL
)
GROUP BY population, label, n_rows
