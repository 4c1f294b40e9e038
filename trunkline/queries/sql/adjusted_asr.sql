-- uses: records.files, calls, segments, attempts
SELECT trunk_side, trunk_id, time_bucket(INTERVAL 15 MINUTE, i_iam_t) AS window_start, count(*) AS seizures,
    count(*) FILTER (connected) AS answers, 100 * answers / seizures AS asr,
    count(*) FILTER (connected OR cause NOT IN (1, 17, 18, 19, 28)) AS adjusted_seizures,
    100 * answers / nullif(adjusted_seizures, 0) AS adjusted_asr
FROM (
    SELECT 'vendor' AS trunk_side, e_tg_id AS trunk_id, e_rel_cause AS cause, connected, i_iam_t FROM attempts
    UNION ALL SELECT 'customer', i_tg_id, i_rel_cause, call_status = 'S', i_iam_t FROM calls)
WHERE i_iam_t IS NOT NULL GROUP BY 1, 2, 3
