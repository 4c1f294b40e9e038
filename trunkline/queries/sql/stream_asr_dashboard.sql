-- uses: parsed, records.messages, calls, segments, attempts, keyed
SELECT time_bucket(INTERVAL 15 MINUTE, arrived_at) AS window_start, vend_id, count(*) AS seizures,
    count(*) FILTER (connected) AS answers, 100 * answers / seizures AS asr,
    count(*) FILTER (connected OR e_rel_cause NOT IN (1, 17, 18, 19, 28)) AS adjusted_seizures,
    100 * answers / nullif(adjusted_seizures, 0) AS adjusted_asr
FROM keyed GROUP BY 1, 2
