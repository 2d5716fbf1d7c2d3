-- uses: labelled_values, child_reading_features
WITH fitted AS (
    SELECT label, feature, place, count(*) AS n_rows, avg(value) AS mean, var_pop(value) + 1 / 12 AS variance
    FROM labelled_values
    WHERE population = 'child' AND label IS NOT NULL
        AND row_id NOT IN (SELECT row_id FROM labelled_values WHERE population = 'child' AND value IS NULL)
    GROUP BY ALL
), likelihoods AS (
    SELECT chldn_cstmr_id, label,
        ln(n_rows) - sum(ln(variance) + (vector[place] - mean) ^ 2 / variance ORDER BY place) / 2 AS log_odds,
        exp(log_odds - max(log_odds) OVER (PARTITION BY chldn_cstmr_id)) AS odds
    FROM fitted, (
        SELECT chldn_cstmr_id, [age, ct_click, ct_completed, video_count, ebook_count,
            lang, social_history, encyclopedia, math_science, culture_art] AS vector
        FROM child_reading_features
        WHERE age IS NOT NULL
    )
    GROUP BY chldn_cstmr_id, label, n_rows
)
SELECT chldn_cstmr_id, first(label ORDER BY log_odds DESC, label) AS cluster_label, 1 / sum(odds) AS probability
FROM likelihoods
GROUP BY chldn_cstmr_id
