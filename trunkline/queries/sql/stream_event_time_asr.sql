-- uses: parsed, records.messages, calls
WITH judged AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, i_iam_t) AS window_start,
        arrived_at > window_start + INTERVAL 75 MINUTE AS late
    FROM calls WHERE i_iam_t IS NOT NULL)
SELECT window_start, i_tg_id, count(*) FILTER (NOT late) AS calls,
    count(*) FILTER (NOT late AND call_status = 'S') AS answers,
    100 * answers / nullif(count(*) FILTER (NOT late), 0) AS asr, count(*) FILTER (late) AS late_calls
FROM judged GROUP BY 1, 2
