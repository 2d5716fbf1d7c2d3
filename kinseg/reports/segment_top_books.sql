-- uses: recent_reading, child_segmentation
SELECT cluster,
    row_number() OVER (PARTITION BY cluster ORDER BY readers DESC, finishers DESC, book_code)::INT AS book_rank,
    book_code, readers, finishers
FROM (
    SELECT cluster, book_code, count(DISTINCT chldn_cstmr_id) AS readers,
        count(DISTINCT chldn_cstmr_id) FILTER (is_completion) AS finishers
    FROM recent_reading
    JOIN member_links USING (member_code)
    JOIN child_segmentation ON chldn_cstmr_id = customer_number
    WHERE book_code IN (SELECT book_cd FROM book_catalog)
    GROUP BY ALL
)
QUALIFY book_rank <= 10
