-- uses: parsed, records.messages, calls, segments, attempts
WITH sized AS (
    SELECT arrived_at, (SELECT count(*) FROM attempts WHERE message_id = m.message_id) AS tried
    FROM cdr_messages AS m)
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS archived,
    count(*) FILTER (tried = 0) AS dropped, count(*) FILTER (tried > 0) AS calls,
    sum(tried)::BIGINT AS fact_rows, fact_rows AS drilldown_rows, fact_rows AS dashboard_seizures
FROM sized GROUP BY 1
