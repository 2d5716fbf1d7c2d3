-- uses: labelled_rows
SELECT population, customer_id, sum(label_rows)::BIGINT AS n_rows, count(*) AS n_labels,
    first(label ORDER BY label_rows DESC, label) AS top_label, max(label_rows) AS top_rows
FROM (
    SELECT population, customer_id, label, count(*) AS label_rows
    FROM labelled_rows
    WHERE customer_id IS NOT NULL AND label IS NOT NULL
    GROUP BY ALL
)
GROUP BY population, customer_id
HAVING count(*) > 1
