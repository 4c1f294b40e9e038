SELECT *,
    coalesce((SELECT min(cust_id) FROM customer_dim WHERE customer_trunk_id = i_tg_id), 0) AS cust_id,
    coalesce((SELECT min(vend_id) FROM vendor_dim WHERE vendor_trunk_id = e_tg_id), 0) AS vend_id,
    coalesce((SELECT min(rel_code_id) FROM release_code_dim WHERE release_code_number = i_rel_cause), 0)
        AS cust_rel_id,
    coalesce((SELECT min(rel_code_id) FROM release_code_dim WHERE release_code_number = e_rel_cause), 0)
        AS vend_rel_id
FROM attempts
