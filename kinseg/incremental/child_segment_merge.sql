-- uses: dated_output_backfill
SELECT chldn_cstmr_id, july AS previous_cluster, coalesce(august, july) AS cluster, scored_on,
    CASE WHEN july IS NULL THEN 'new' WHEN august IS NULL THEN 'lapsed' WHEN july = august THEN 'same' ELSE 'moved' END
        AS change
FROM (
    SELECT chldn_cstmr_id, max(stnd_ymd) AS scored_on,
        max(cluster) FILTER (month(stnd_ymd) = 7) AS july, max(cluster) FILTER (month(stnd_ymd) = 8) AS august
    FROM dated_output_backfill
    WHERE chldn_cstmr_id IS NOT NULL AND stnd_ymd >= DATE '2024-07-12'
    GROUP BY chldn_cstmr_id
)
