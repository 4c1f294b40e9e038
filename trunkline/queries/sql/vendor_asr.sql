-- uses: facts
WITH network AS (
    SELECT window_start, 100 * count(*) FILTER (connected = 1) / count(*) AS network_asr
    FROM facts WHERE early_event = 0 GROUP BY 1)
SELECT window_start, vend_id, vendor_name, count(*) AS seizures, count(*) FILTER (connected = 1) AS answers,
    100 * answers / seizures AS asr, network_asr
FROM facts LEFT JOIN vendor_dim USING (vend_id) LEFT JOIN network USING (window_start)
GROUP BY 1, 2, 3, network_asr
