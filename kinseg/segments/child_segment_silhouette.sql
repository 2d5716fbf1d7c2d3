-- uses: labelled_rows
-- Compares every distinct row with every other, which only a small table allows.
WITH points AS (
    SELECT row_number() OVER () AS point, label, vector, count(*) AS copies
    FROM labelled_rows
    WHERE population = 'child' AND label IS NOT NULL AND list_count(vector) = 10
    GROUP BY label, vector
), to_labels AS (
    SELECT own.point, own.label, own.copies, other.label = own.label AS is_own,
        sum(other.copies * list_distance(own.vector, other.vector) ^ 2)
            / nullif(sum(other.copies) - is_own::INT, 0) AS mean_distance
    FROM points AS own, points AS other
    GROUP BY own.point, own.label, own.copies, other.label
), per_point AS (
    SELECT label, copies, min(mean_distance) FILTER (is_own) AS a, min(mean_distance) FILTER (NOT is_own) AS b
    FROM to_labels
    GROUP BY point, label, copies
)
SELECT label AS cluster_label, sum(copies)::BIGINT AS n_rows,
    sum(copies * coalesce((b - a) / nullif(greatest(a, b), 0), 0)) / sum(copies) AS silhouette
FROM per_point
GROUP BY label
