-- uses: records.files, calls, segments, attempts, prefixes, places
SELECT lookup_name, lookup_key, count(*) AS misses, min(i_iam_t) AS first_seen, max(i_iam_t) AS last_seen
FROM (
    SELECT 'customer' AS lookup_name, i_tg_id::VARCHAR AS lookup_key, i_iam_t
    FROM calls ANTI JOIN customer_dim ON customer_trunk_id = i_tg_id
    UNION ALL SELECT 'customer_release', i_rel_cause::VARCHAR, i_iam_t
    FROM calls ANTI JOIN release_code_dim ON release_code_number = i_rel_cause
    UNION ALL SELECT 'vendor', e_tg_id::VARCHAR, i_iam_t
    FROM attempts ANTI JOIN vendor_dim ON vendor_trunk_id = e_tg_id
    UNION ALL SELECT 'vendor_release', e_rel_cause::VARCHAR, i_iam_t
    FROM attempts ANTI JOIN release_code_dim ON release_code_number = e_rel_cause
    UNION ALL SELECT call_class, CASE call_class WHEN 'domestic' THEN probe ELSE left(probe, 3) END, i_iam_t
    FROM calls JOIN places USING (call_class, term_number) WHERE matched_prefix IS NULL)
GROUP BY ALL
