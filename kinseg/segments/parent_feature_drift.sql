-- uses: labelled_values, buyer_profile
WITH old_values AS (
    SELECT feature, value FROM labelled_values WHERE population = 'parent'
), both_values AS (
    SELECT feature, value, true AS is_old FROM old_values WHERE value IS NOT NULL
    UNION ALL
    SELECT feature, value, false
    FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (prnts_cstmr_id))::DOUBLE FROM buyer_profile)
          ON COLUMNS(*) INTO NAME feature VALUE value)
), edges AS (
    SELECT feature,
        list_distinct(list_transform(range(1, 10), lambda tenth: ascending[(n * tenth + 9) // 10])) AS edges
    FROM (
        SELECT feature, list(value ORDER BY value NULLS LAST) AS ascending, count(value) AS n
        FROM old_values
        GROUP BY feature
    )
), bins AS (
    SELECT feature, len(edges)::INT + 1 AS n_bins, len(list_filter(edges, lambda edge: edge < value)) AS bin,
        count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
    FROM edges
    LEFT JOIN both_values USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT *, sum(old_rows) OVER (PARTITION BY feature)::BIGINT AS n_old,
        sum(new_rows) OVER (PARTITION BY feature)::BIGINT AS n_new,
        greatest(old_rows / nullif(n_old, 0), 0.0001) AS p, greatest(new_rows / nullif(n_new, 0), 0.0001) AS q
    FROM bins
)
SELECT feature, n_old, n_new, n_bins, if(least(n_old, n_new) > 0, sum((q - p) * ln(q / p)), NULL) AS psi
FROM shares
GROUP BY feature, n_old, n_new, n_bins
