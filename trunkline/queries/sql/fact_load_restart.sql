-- uses: parsed, records.messages, calls, segments, attempts, keyed, prefixes, places, new_facts
SELECT call_ts::DATE AS load_date, vend_id, count(*) AS fact_rows, count(*) AS distinct_ids,
    count(*) FILTER (early_event = 0) AS calls, count(*) FILTER (connected = 1) AS answers,
    sum(call_duration_cust) AS talk_seconds
FROM (SELECT * FROM cdr_fact UNION ALL BY NAME SELECT * FROM new_facts) GROUP BY 1, 2
