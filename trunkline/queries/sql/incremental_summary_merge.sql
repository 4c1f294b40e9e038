-- uses: last_writes, merged_facts
SELECT time_bucket(INTERVAL 15 MINUTE, call_ts) AS window_start, vend_id, count(*) AS seizures,
    count(*) FILTER (connected = 1) AS answers, count(*) FILTER (early_event = 0) AS calls,
    sum(e_pdd)::BIGINT AS e_pdd_total
FROM merged_facts GROUP BY ALL
