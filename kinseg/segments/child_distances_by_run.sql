-- uses: reading_by_run, centres
-- Every scorable child of every run with every usable centre, nearest first.
SELECT reading_by_run.*, cluster, cluster_label,
    [age, ct_click, ct_completed, video_count, ebook_count,
     lang, social_history, encyclopedia, math_science, culture_art]::DOUBLE[] AS vector,
    sqrt(list_sum(list_transform(vector, lambda v, place: (v - means[place]) ^ 2))) AS distance,
    row_number() OVER (PARTITION BY run_date, chldn_cstmr_id ORDER BY distance, cluster) AS choice
FROM reading_by_run, (SELECT * FROM centres WHERE population = 'child' AND usable)
WHERE age IS NOT NULL
