-- uses: records.files, calls, prefixes, places
WITH cuts AS (
    SELECT call_class, term_number, left(term_number, unnest(range(1, 7))) AS dial_prefix
    FROM places WHERE length(term_number) = 10),
legacy AS (
    SELECT call_class, term_number, arg_max(geo_id, length(dial_prefix)) AS old_id
    FROM cuts JOIN prefixes USING (call_class, dial_prefix) GROUP BY ALL)
SELECT coalesce(old_id, 0) AS legacy_geo_id, coalesce(geo_id, 0) AS geo_id, count(*) AS calls,
    count(*) FILTER (call_status = 'S') AS answers
FROM calls JOIN places USING (call_class, term_number) LEFT JOIN legacy USING (call_class, term_number)
WHERE call_class = 'domestic' AND coalesce(old_id, 0) <> coalesce(geo_id, 0) GROUP BY 1, 2
