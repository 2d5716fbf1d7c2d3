-- uses: timed_visits, parent_segmentation
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY viewers DESC, views DESC, mno)::INT AS product_rank,
    mno, mtrl_nm, viewers, views
FROM (
    SELECT cluster, mno, mtrl_nm, count(DISTINCT prnts_cstmr_id) AS viewers, count(*) AS views
    FROM timed_visits
    JOIN materials ON mno = product_code
    JOIN (SELECT DISTINCT * FROM member_links) ON member_code = user_seq
    JOIN parent_segmentation ON prnts_cstmr_id = customer_number
    WHERE visit_ts BETWEEN TIMESTAMP '2022-08-12' AND TIMESTAMP '2024-08-12'
    GROUP BY ALL
)
QUALIFY product_rank <= 10
