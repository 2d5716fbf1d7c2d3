-- uses: labelled_rows
SELECT population, row_number() OVER (PARTITION BY population ORDER BY md5('42:' || row_id), row_id)::INT AS draw_no,
    row_id, customer_id, label AS cluster
FROM labelled_rows
QUALIFY draw_no <= 5000
