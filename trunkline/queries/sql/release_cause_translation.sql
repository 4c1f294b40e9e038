SELECT vend_rel_id, cust_rel_id, v.release_code_number AS vendor_cause, c.release_code_number AS customer_cause,
    vendor_cause <> customer_cause AS translated, count(*) AS calls,
    count(*) / sum(count(*)) OVER (PARTITION BY vend_rel_id) AS share
FROM cdr_fact
LEFT JOIN release_code_dim AS v ON v.rel_code_id = vend_rel_id
LEFT JOIN release_code_dim AS c ON c.rel_code_id = cust_rel_id
WHERE early_event = 0 AND connected = 0 GROUP BY 1, 2, 3, 4
