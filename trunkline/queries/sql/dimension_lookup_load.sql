-- uses: prefixes
SELECT lookup_name, lookup_key, min(id) AS dim_id, count(*) AS candidates
FROM (
    SELECT 'customer' AS lookup_name, customer_trunk_id::VARCHAR AS lookup_key, cust_id AS id FROM customer_dim
    UNION ALL SELECT 'vendor', vendor_trunk_id::VARCHAR, vend_id FROM vendor_dim
    UNION ALL SELECT 'release', release_code_number::VARCHAR, rel_code_id FROM release_code_dim
    UNION ALL SELECT 'date', year_val || '-' || day_of_year, date_id FROM date_dim)
WHERE lookup_key IS NOT NULL GROUP BY ALL
UNION ALL
SELECT * FROM prefixes
