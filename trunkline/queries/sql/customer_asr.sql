-- uses: facts
SELECT window_start, cust_id, customer_name, count(*) AS calls, count(*) FILTER (connected = 1) AS answers,
    100 * answers / calls AS asr, avg(call_duration_cust) FILTER (connected = 1) AS acd_seconds
FROM facts LEFT JOIN customer_dim USING (cust_id) WHERE early_event = 0 GROUP BY 1, 2, 3
