-- uses: facts
WITH abroad AS (
    SELECT * FROM facts JOIN geography_dim USING (geo_id)
    WHERE early_event = 0 AND country_name IS NOT NULL AND dial_code > '1'),
hours AS (
    SELECT cust_id, country_name, hour_start, count(*) AS calls, sum(call_duration_cust) AS talk_seconds
    FROM abroad GROUP BY ALL),
compared AS (
    SELECT *, (
        SELECT count(*) FROM abroad
        WHERE cust_id = h.cust_id AND country_name = h.country_name
            AND call_ts >= h.hour_start - INTERVAL 24 HOUR AND call_ts < h.hour_start) AS previous_calls
    FROM hours AS h WHERE calls >= 10)
SELECT * FROM compared
WHERE calls > previous_calls AND hour_start >= (SELECT min(call_ts) FROM cdr_fact) + INTERVAL 24 HOUR
