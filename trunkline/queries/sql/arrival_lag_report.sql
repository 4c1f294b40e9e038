-- uses: parsed
WITH lags AS (
    SELECT topic_partition, date_trunc('hour', arrived_at) AS hour_start,
        date_diff('millisecond', i_rel_t, arrived_at) AS lag_ms
    FROM parsed)
SELECT topic_partition, hour_start, count(*) AS messages, count(lag_ms) AS timed_messages,
    count(*) FILTER (lag_ms > 3600000) AS late_messages,
    list(lag_ms ORDER BY lag_ms NULLS LAST)[(timed_messages + 1) // 2] AS median_lag_ms,
    max(lag_ms) AS max_lag_ms
FROM lags GROUP BY 1, 2
