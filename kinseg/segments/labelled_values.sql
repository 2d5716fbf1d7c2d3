-- uses: labelled_rows
-- One row per labelled-set row and feature.
SELECT population, row_id, label, n_scoring,
    generate_subscripts(vector, 1) AS place, unnest(names) AS feature, unnest(vector) AS value
FROM labelled_rows
