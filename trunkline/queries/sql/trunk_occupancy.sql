-- uses: records.files, calls
WITH spread AS (
    SELECT i_tg_id, i_iam_t, i_rel_t,
        unnest(range(time_bucket(INTERVAL 15 MINUTE, i_iam_t), i_rel_t, INTERVAL 15 MINUTE)) AS window_start
    FROM calls WHERE i_rel_t > i_iam_t AND i_rel_t <= i_iam_t + INTERVAL 24 HOUR)
SELECT i_tg_id, window_start, count(*) AS active_calls,
    sum(date_diff('microsecond', greatest(i_iam_t, window_start),
        least(i_rel_t, window_start + INTERVAL 15 MINUTE))) / 1e6 AS busy_seconds,
    busy_seconds / 900 AS erlangs
FROM spread GROUP BY 1, 2
