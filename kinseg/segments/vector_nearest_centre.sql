WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64
), label_centres AS (
    SELECT label AS cluster_label, (row_number() OVER (ORDER BY label) - 1)::INT AS cluster,
        list(mean ORDER BY place) AS means
    FROM (
        SELECT label, place, avg(vector[place]) AS mean
        FROM usable, range(1, 65) AS places (place)
        WHERE label IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY label
), nearest AS (
    SELECT vec_id, cluster, cluster_label, list_distance(vector, means) AS distance
    FROM usable, label_centres
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, cluster_label, distance FROM embeddings LEFT JOIN nearest USING (vec_id)
