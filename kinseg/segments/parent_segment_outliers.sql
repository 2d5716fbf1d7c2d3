-- uses: parents_scored_by_run
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY distance DESC, prnts_cstmr_id)::INT AS outlier_rank,
    prnts_cstmr_id, distance, features[list_position(gaps, list_max(gaps))] AS top_feature
FROM (
    SELECT *, list_transform(range(1, 9), lambda place: abs(vector[place] - means[place])) AS gaps
    FROM parents_scored_by_run
    WHERE run_date = DATE '2024-08-12'
)
QUALIFY outlier_rank <= 20
