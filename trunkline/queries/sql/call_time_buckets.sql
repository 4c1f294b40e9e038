-- uses: records.files, calls
WITH ended AS (
    SELECT cdr_seq,
        CASE WHEN abs(call_duration_cust) <= 1e9 THEN trunc(call_duration_cust) ELSE 0 END AS talk,
        i_iam_t + to_seconds(talk::BIGINT) AS call_end,
        timezone('America/Chicago', timezone('UTC', call_end)) AS wall_clock
    FROM calls)
SELECT cdr_seq, call_end,
    (hour(wall_clock) * 4 + minute(wall_clock) // 15 + 1)::INTEGER AS time_id,
    year(wall_clock) || '-' || dayofyear(wall_clock) AS date_key,
    CASE WHEN call_end IS NULL THEN -1 ELSE coalesce((
        SELECT min(date_id) FROM date_dim
        WHERE year_val = year(wall_clock) AND day_of_year = dayofyear(wall_clock)), 0) END AS date_id
FROM ended
