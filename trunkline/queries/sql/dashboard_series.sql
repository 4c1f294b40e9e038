-- uses: facts
WITH quarters AS (
    SELECT day + to_minutes(15 * unnest(range(96))) AS window_start
    FROM (SELECT DISTINCT call_ts::DATE::TIMESTAMP AS day FROM facts)),
grid AS (
    SELECT vend_id, unnest((SELECT list(window_start) FROM quarters)) AS window_start
    FROM (SELECT DISTINCT vend_id FROM facts)),
series AS (
    SELECT vend_id, window_start, count(id) AS seizures, count(*) FILTER (connected = 1) AS answers
    FROM grid LEFT JOIN facts USING (vend_id, window_start) GROUP BY 1, 2)
SELECT s.*, 100 * sum(s.answers) OVER last_hour / nullif(sum(s.seizures) OVER last_hour, 0) AS hour_asr,
    w.seizures AS seizures_week_before
FROM series AS s
LEFT JOIN series AS w ON w.vend_id = s.vend_id AND w.window_start = s.window_start - INTERVAL 168 HOUR
WINDOW last_hour AS (PARTITION BY s.vend_id ORDER BY s.window_start RANGE INTERVAL 45 MINUTE PRECEDING)
