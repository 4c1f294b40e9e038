-- uses: records.files, calls, prefixes, places
WITH probed AS (
    SELECT call_class, matched_prefix, left(probe, unnest(range(1, length(probe) + 1))) AS dial_prefix
    FROM calls JOIN places USING (call_class, term_number) WHERE length(probe) >= 2)
SELECT call_class, dial_prefix, geo_id, count(matched_prefix) AS covered_calls,
    count(*) FILTER (matched_prefix = dial_prefix) AS won_calls
FROM prefixes LEFT JOIN probed USING (call_class, dial_prefix) GROUP BY 1, 2, 3
