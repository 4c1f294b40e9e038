-- uses: parsed, records.messages, calls, segments, attempts
SELECT time_bucket(INTERVAL 15 MINUTE, arrived_at) AS window_start, e_tg_id, count(*) AS seizures,
    count(*) FILTER (connected) AS answers, 100 * answers / seizures AS asr,
    count(*) FILTER (connected OR e_rel_cause NOT IN (1, 17, 18, 19, 28)) AS adjusted_seizures,
    100 * answers / nullif(adjusted_seizures, 0) AS adjusted_asr
FROM attempts
-- The windows whose end the watermark passes on its way from 1970 to an hour before the last arrival.
WHERE window_start >= TIMESTAMP '1970-01-01'
    AND window_start + INTERVAL 75 MINUTE <= (SELECT max(arrived_at) FROM calls)
GROUP BY 1, 2
