-- uses: parsed, records.messages, calls, segments, attempts, keyed
WITH known AS (
    SELECT 'customer' AS kind, customer_trunk_id AS key, cust_id AS id FROM customer_dim
    UNION ALL SELECT 'vendor', vendor_trunk_id, vend_id FROM vendor_dim
    UNION ALL SELECT 'release', release_code_number, rel_code_id FROM release_code_dim
), missing AS (
    SELECT unnest(['customer', 'vendor', 'release', 'release']) AS kind,
        unnest([i_tg_id, e_tg_id, i_rel_cause, e_rel_cause]) AS key
    FROM keyed
    EXCEPT SELECT kind, key FROM known
), added AS (
    SELECT kind, key, row_number() OVER (PARTITION BY kind ORDER BY key)
        + greatest((SELECT max(id) FROM known WHERE known.kind = missing.kind), 0) AS id
    FROM missing
    WHERE key <> 0
)
SELECT message_id, route, i_tg_id, coalesce(a.id, cust_id) AS cust_id, e_tg_id, coalesce(b.id, vend_id) AS vend_id,
    i_rel_cause, coalesce(c.id, cust_rel_id) AS cust_rel_id, e_rel_cause, coalesce(d.id, vend_rel_id) AS vend_rel_id
FROM keyed
LEFT JOIN added a ON a.kind = 'customer' AND a.key = i_tg_id
LEFT JOIN added b ON b.kind = 'vendor' AND b.key = e_tg_id
LEFT JOIN added c ON c.kind = 'release' AND c.key = i_rel_cause
LEFT JOIN added d ON d.kind = 'release' AND d.key = e_rel_cause
WHERE coalesce(a.id, b.id, c.id, d.id) IS NOT NULL
