-- uses: facts
SELECT vend_id, call_date, calls, delays[ceil(calls * 50 / 100)::BIGINT] AS p50_ms,
    delays[ceil(calls * 95 / 100)::BIGINT] AS p95_ms, delays[ceil(calls * 99 / 100)::BIGINT] AS p99_ms,
    delays[calls] AS max_ms
FROM (
    SELECT vend_id, call_date, count(*) AS calls, list(e_pdd ORDER BY e_pdd) AS delays
    FROM facts WHERE early_event = 0 AND e_pdd > 0 GROUP BY ALL)
