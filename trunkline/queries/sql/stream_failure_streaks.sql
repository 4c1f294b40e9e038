WITH numbered AS (
    SELECT *, count(*) FILTER (connected = 1) OVER (
        PARTITION BY vend_id ORDER BY call_ts, id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS answers_before
    FROM cdr_fact WHERE vend_id <> 0)
SELECT vend_id, first(id ORDER BY call_ts, id DESC) AS first_id, min(call_ts) AS started_at,
    max(call_ts) FILTER (connected <> 1) AS last_failure_at, count(*) FILTER (connected <> 1) AS failures,
    max(call_ts) FILTER (connected = 1) AS recovered_at
FROM numbered GROUP BY vend_id, answers_before HAVING failures >= 10
