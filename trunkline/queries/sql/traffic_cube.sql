-- uses: facts
WITH named AS (
    SELECT facts.*, coalesce(customer_name, 'unknown') AS customer_name,
        coalesce(vendor_name, 'unknown') AS vendor_name, coalesce(country_name, 'unknown') AS country_name
    FROM facts LEFT JOIN customer_dim USING (cust_id) LEFT JOIN vendor_dim USING (vend_id)
    LEFT JOIN geography_dim USING (geo_id))
SELECT grouping(call_date, customer_name, vendor_name, country_name)::INTEGER AS total_mask,
    call_date, customer_name, vendor_name, country_name, count(*) AS seizures,
    count(*) FILTER (early_event = 0) AS calls, count(*) FILTER (connected = 1) AS answers,
    sum(call_duration_cust) AS talk_seconds, 100 * answers / seizures AS asr
FROM named GROUP BY CUBE (call_date, customer_name, vendor_name, country_name) HAVING seizures > 0
