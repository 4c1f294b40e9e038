SELECT cust_id, route, count(*) AS calls, count(*) FILTER (connected = 1) AS answers,
    sum(count(*)) OVER (PARTITION BY cust_id ORDER BY route) / sum(count(*)) OVER (PARTITION BY cust_id)
        AS cumulative_share,
    avg(i_pdd) FILTER (i_pdd > 0) AS avg_i_pdd
FROM cdr_fact WHERE early_event = 0 GROUP BY 1, 2
