SELECT *,
    time_bucket(INTERVAL 15 MINUTE, call_ts) AS window_start,
    date_trunc('hour', call_ts) AS hour_start,
    timezone('America/Chicago', timezone('UTC', call_ts)) AS wall_clock,
    wall_clock::DATE AS call_date
FROM cdr_fact
