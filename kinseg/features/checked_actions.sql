-- Every row of the reader log, with its day if the text is valid and whether it is a reading action.
SELECT *,
    CASE WHEN regexp_full_match(stnd_ymd, '\d{4}-\d\d-\d\d') AND stnd_ymd >= '0001'
        THEN try_strptime(stnd_ymd, '%Y-%m-%d')::DATE END AS action_day,
    rms_action IN ('RMS_EB_RA', 'RMS_MO_DVS') AS is_click,
    rms_action IN ('RMS_EB_RE', 'RMS_MO_RE') AS is_completion,
    CASE
        WHEN action_day IS NULL THEN 'bad_date'
        WHEN (is_click OR is_completion) IS NOT TRUE THEN 'other_action'
        WHEN media_fm IN ('PDFC', 'PDF', 'CT', 'MP3', 'MP3T', 'APPB', 'ZIP', 'MP4A', 'MP4C') THEN 'accepted'
        ELSE 'other_media'
    END AS status
FROM child_actions
