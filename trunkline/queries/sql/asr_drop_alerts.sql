-- uses: facts
WITH hours AS (
    SELECT vend_id, hour_start, count(*) AS n, count(*) FILTER (connected = 1) AS a FROM facts GROUP BY ALL)
SELECT h.vend_id, h.hour_start, h.n AS seizures, 100 * h.a / h.n AS asr,
    sum(b.n)::BIGINT AS baseline_seizures, 100 * sum(b.a) / sum(b.n) AS baseline_asr
FROM hours AS h JOIN hours AS b ON h.vend_id = b.vend_id
    AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR AND b.hour_start < h.hour_start
GROUP BY h.vend_id, h.hour_start, h.n, h.a
HAVING h.n >= 5 AND sum(b.n) >= 20 AND 2 * h.a * sum(b.n) < sum(b.a) * h.n
