-- uses: labelled_values
SELECT population, feature, count(value) AS n_values, count(*) - count(value) AS n_missing, avg(value) AS mean,
    if(min(value) = max(value), 0, stddev_pop(value)) AS sd,
    coalesce(nullif(sd, 0), 1) AS scale
FROM labelled_values
GROUP BY population, feature
