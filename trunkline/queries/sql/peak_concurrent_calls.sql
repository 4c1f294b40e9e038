-- uses: records.files, calls
WITH changes AS (
    SELECT i_tg_id, unnest([i_iam_t, i_rel_t]) AS instant, unnest([1, -1]) AS change
    FROM calls WHERE i_rel_t > i_iam_t AND i_rel_t <= i_iam_t + INTERVAL 24 HOUR),
levels AS (SELECT *, sum(change) OVER (PARTITION BY i_tg_id ORDER BY instant)::BIGINT AS held FROM changes)
SELECT i_tg_id, count(*) // 2 AS calls, max(held) AS peak_calls, first(instant ORDER BY held DESC, instant) AS peak_at
FROM levels GROUP BY 1
