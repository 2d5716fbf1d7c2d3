-- uses: centres
SELECT cluster, cluster_label, n_rows,
    means[1] AS age,
    means[2] AS ct_click,
    means[3] AS ct_completed,
    means[4] AS video_count,
    means[5] AS ebook_count,
    means[6] AS lang,
    means[7] AS social_history,
    means[8] AS encyclopedia,
    means[9] AS math_science,
    means[10] AS culture_art
FROM centres
WHERE population = 'child'
