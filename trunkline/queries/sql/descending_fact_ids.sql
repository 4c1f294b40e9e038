-- uses: parsed, records.messages, calls, segments, attempts
SELECT message_id, route,
    (SELECT coalesce(min(id) - 1, 9223372036854775807) FROM cdr_fact)
        - (row_number() OVER (ORDER BY arrived_at, message_id, route) - 1) AS id
FROM attempts
