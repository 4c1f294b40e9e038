-- uses: records.files, calls
WITH answered AS (
    SELECT *, coalesce((SELECT min(vend_id) FROM vendor_dim WHERE vendor_trunk_id = e_tg_id), 0) AS vend_id,
        e_packet_received >= 0 AND e_packet_lost >= 0 AND e_jitter >= 0 AND e_latency >= 0
            AND (e_packet_received > 0 OR e_packet_lost > 0) AS measured
    FROM calls WHERE call_status = 'S' AND i_iam_t IS NOT NULL)
SELECT vend_id, timezone('America/Chicago', timezone('UTC', i_iam_t))::DATE AS call_date, count(*) AS calls,
    count(*) FILTER (measured) AS measured_calls,
    100 * sum(e_packet_lost) FILTER (measured)
        / (sum(e_packet_received) FILTER (measured) + sum(e_packet_lost) FILTER (measured)) AS loss_percent,
    avg(e_jitter) FILTER (measured) AS avg_jitter_ms, avg(e_latency) FILTER (measured) AS avg_latency_ms
FROM answered GROUP BY 1, 2
