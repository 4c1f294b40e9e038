-- uses: facts
SELECT call_date, (hour(wall_clock) * 4 + minute(wall_clock) // 15 + 1)::INTEGER AS time_id, cust_id, vend_id,
    coalesce((SELECT min(date_id) FROM date_dim
              WHERE year_val = year(call_date) AND day_of_year = dayofyear(call_date)), 0) AS date_id,
    count(*) AS seizures, count(*) FILTER (connected = 1) AS answers, count(*) FILTER (early_event = 0) AS calls,
    sum(call_duration_cust) AS talk_seconds, avg(i_pdd) FILTER (early_event = 0) AS avg_i_pdd,
    avg(e_pdd) FILTER (early_event = 0) AS avg_e_pdd
FROM facts GROUP BY 1, 2, 3, 4
